-- Adherence per weekday and hour.
-- uses: counted_visits
SELECT (isodow(visit_ts) - 1)::INTEGER AS weekday_no,
    if(visit_ts = visit_date, NULL, hour(visit_ts))::INTEGER AS hour_no,
    count(*) FILTER (is_done) AS done, count(visit_id) AS planned,
    (done / nullif(planned, 0) * 100)::DECIMAL(10, 2) AS pct,
    count(*) FILTER (checkin_type = 'Manual e GPS') AS with_gps
FROM counted_visits
GROUP BY weekday_no, hour_no
