"""Reports and jobs, grouped by subject.

``delivery``: ad delivery diagnostics; ``funnel``: load/show/click funnel;
``daily``: installs, revenue, ARPU and active users; ``monetization``: impressions,
revenue, eCPM and A/B cohorts; ``users``: latest user state and its export;
``economy``: coin economy and sheet validation; ``ingest``: typed log tables;
``estimates``: bounded-error sketches; ``risk``: failure-probability model.
"""
