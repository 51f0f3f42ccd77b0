-- Every team-season metric min-max scaled against its league over all seasons.
WITH m AS (
    SELECT row_id, league, team, season,
        CASE WHEN (lower(CAST(avg AS VARCHAR)) LIKE '%nan') THEN NULL ELSE avg END AS avg,
        CASE WHEN (lower(CAST(wpct AS VARCHAR)) LIKE '%nan') THEN NULL ELSE wpct END AS wpct,
        CASE WHEN (lower(CAST(ops AS VARCHAR)) LIKE '%nan') THEN NULL ELSE ops END AS ops,
        CAST(sv AS DOUBLE) AS sv,
        CASE WHEN (lower(CAST(era AS VARCHAR)) LIKE '%nan') THEN NULL ELSE era END AS era,
        CASE WHEN (lower(CAST(whip AS VARCHAR)) LIKE '%nan') THEN NULL ELSE whip END AS whip,
        CAST(runs AS DOUBLE) AS runs, CAST(runs_allowed AS DOUBLE) AS runs_allowed,
        CAST(hr AS DOUBLE) AS hr, CAST(sb AS DOUBLE) AS sb, CAST(errors AS DOUBLE) AS errors
    FROM team_seasons
),
b AS (
    SELECT league,
        min(avg) AS lo_avg, max(avg) AS hi_avg, min(wpct) AS lo_wpct, max(wpct) AS hi_wpct,
        min(ops) AS lo_ops, max(ops) AS hi_ops, min(sv) AS lo_sv, max(sv) AS hi_sv,
        min(era) AS lo_era, max(era) AS hi_era, min(whip) AS lo_whip, max(whip) AS hi_whip,
        min(runs) AS lo_runs, max(runs) AS hi_runs,
        min(runs_allowed) AS lo_ra, max(runs_allowed) AS hi_ra,
        min(hr) AS lo_hr, max(hr) AS hi_hr, min(sb) AS lo_sb, max(sb) AS hi_sb,
        min(errors) AS lo_err, max(errors) AS hi_err
    FROM m GROUP BY league
)
SELECT row_id, m.league, team, season,
    CASE WHEN avg IS NULL THEN NULL WHEN hi_avg = lo_avg THEN 0.0 ELSE (avg - lo_avg) / (hi_avg - lo_avg) END AS avg,
    CASE WHEN wpct IS NULL THEN NULL WHEN hi_wpct = lo_wpct THEN 0.0 ELSE (wpct - lo_wpct) / (hi_wpct - lo_wpct) END AS wpct,
    CASE WHEN ops IS NULL THEN NULL WHEN hi_ops = lo_ops THEN 0.0 ELSE (ops - lo_ops) / (hi_ops - lo_ops) END AS ops,
    CASE WHEN sv IS NULL THEN NULL WHEN hi_sv = lo_sv THEN 0.0 ELSE (sv - lo_sv) / (hi_sv - lo_sv) END AS sv,
    CASE WHEN era IS NULL THEN NULL WHEN hi_era = lo_era THEN 0.0 ELSE (era - lo_era) / (hi_era - lo_era) END AS era,
    CASE WHEN whip IS NULL THEN NULL WHEN hi_whip = lo_whip THEN 0.0 ELSE (whip - lo_whip) / (hi_whip - lo_whip) END AS whip,
    CASE WHEN runs IS NULL THEN NULL WHEN hi_runs = lo_runs THEN 0.0 ELSE (runs - lo_runs) / (hi_runs - lo_runs) END AS runs,
    CASE WHEN runs_allowed IS NULL THEN NULL WHEN hi_ra = lo_ra THEN 0.0 ELSE (runs_allowed - lo_ra) / (hi_ra - lo_ra) END AS runs_allowed,
    CASE WHEN hr IS NULL THEN NULL WHEN hi_hr = lo_hr THEN 0.0 ELSE (hr - lo_hr) / (hi_hr - lo_hr) END AS hr,
    CASE WHEN sb IS NULL THEN NULL WHEN hi_sb = lo_sb THEN 0.0 ELSE (sb - lo_sb) / (hi_sb - lo_sb) END AS sb,
    CASE WHEN errors IS NULL THEN NULL WHEN hi_err = lo_err THEN 0.0 ELSE (errors - lo_err) / (hi_err - lo_err) END AS errors
FROM m JOIN b ON m.league = b.league
