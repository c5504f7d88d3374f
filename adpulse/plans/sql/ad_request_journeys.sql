SELECT request_id, user_id, placement, requested_at, loaded_at, shown_at, clicked_at, rewarded_at, closed_at, outcome
FROM request_journeys ORDER BY request_id
