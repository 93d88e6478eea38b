-- Each area's day with its last 7 and 28 days.
-- uses: area_daily_counts
SELECT area, visit_date, done, planned, pct,
    (SELECT sum(done) / nullif(sum(planned), 0) * 100 FROM area_daily_counts h
        WHERE h.area = d.area AND d.visit_date - h.visit_date BETWEEN 0 AND 6)::DECIMAL(10, 2) AS pct_7,
    (SELECT sum(done) / nullif(sum(planned), 0) * 100 FROM area_daily_counts h
        WHERE h.area = d.area AND d.visit_date - h.visit_date BETWEEN 0 AND 27)::DECIMAL(10, 2) AS pct_28
FROM area_daily_counts d
