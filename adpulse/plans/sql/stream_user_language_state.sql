WITH s AS (
  SELECT payload_user_id AS user_id, to_language AS language, event_time AS switched_at,
         row_number() OVER (PARTITION BY payload_user_id
                            ORDER BY event_time DESC, to_language DESC NULLS LAST) AS rn
  FROM app_decoded WHERE event_name = 'o_language_switch' AND payload_user_id IS NOT NULL)
SELECT user_id, language, switched_at FROM s WHERE rn = 1 ORDER BY user_id
