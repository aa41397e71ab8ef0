"""Reference SQL fragments over the raw tables, shared by the SQL constants of the jobs."""

# The cleaned panel: latest received message per building and hour.
PANEL_CTE = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY building_id, ts ORDER BY received_at DESC) AS rn_
        FROM meter_readings)
    WHERE rn_ = 1
),
panel AS (
    SELECT building_id, ts, trim(location) AS location,
           CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS kwh,
           temp_c, wind_ms, humidity_pct, precip_mm, sunshine_hr,
           has_nonelectric_cooling = 1e0 AS has_nonelectric_cooling,
           has_solar = 1e0 AS has_solar, received_at
    FROM latest
)"""

# Labelled readings on top of PANEL_CTE.
LABELLED_CTE = PANEL_CTE + """,
based AS (
    SELECT *,
        list_sort(list(kwh) FILTER (WHERE kwh IS NOT NULL) OVER (
            PARTITION BY building_id, isodow(ts), hour(ts) ORDER BY ts
            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) AS frame_
    FROM panel
),
based2 AS (
    SELECT *, CASE
        WHEN len(frame_) = 0 THEN NULL
        WHEN len(frame_) % 2 = 1 THEN frame_[(len(frame_) + 1) // 2]
        ELSE (frame_[len(frame_) // 2] + frame_[len(frame_) // 2 + 1]) / 2 END AS baseline_kwh
    FROM based
),
changed AS (
    SELECT *, CASE
        WHEN baseline_kwh = 0 AND kwh > 0 THEN 'inf'::DOUBLE
        WHEN baseline_kwh = 0 AND kwh < 0 THEN '-inf'::DOUBLE
        WHEN baseline_kwh = 0 THEN 'nan'::DOUBLE
        ELSE ((kwh - baseline_kwh) / baseline_kwh) * 100 END AS change_pct
    FROM based2
    WHERE kwh IS NOT NULL AND baseline_kwh IS NOT NULL AND temp_c IS NOT NULL
      AND wind_ms IS NOT NULL AND humidity_pct IS NOT NULL AND precip_mm IS NOT NULL
      AND sunshine_hr IS NOT NULL
),
labelled AS (
    SELECT building_id, ts, kwh, temp_c, wind_ms, humidity_pct, precip_mm, sunshine_hr,
           has_nonelectric_cooling, has_solar, baseline_kwh, change_pct,
           change_pct > 30 AS is_surge
    FROM changed WHERE NOT isnan(change_pct)
)"""
