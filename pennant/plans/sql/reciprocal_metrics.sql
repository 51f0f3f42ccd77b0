-- Reciprocals of ERA and WHIP; null, NaN and zero give null.
SELECT row_id,
    CASE WHEN era IS NULL OR (lower(CAST(era AS VARCHAR)) LIKE '%nan') OR era = 0 THEN NULL ELSE 1.0 / era END AS inv_era,
    CASE WHEN whip IS NULL OR (lower(CAST(whip AS VARCHAR)) LIKE '%nan') OR whip = 0 THEN NULL ELSE 1.0 / whip END AS inv_whip
FROM team_seasons
