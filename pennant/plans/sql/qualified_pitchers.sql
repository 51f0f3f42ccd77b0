-- Pitcher seasons with strictly more than 43 innings.
SELECT * FROM pitcher_seasons WHERE innings > 43
