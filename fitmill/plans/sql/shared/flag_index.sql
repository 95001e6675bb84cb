-- Each distinct flag, numbered by falling count.
SELECT store_and_fwd_flag, tidy_flag, count(*) AS n_rows,
  CASE WHEN store_and_fwd_flag IS NOT NULL THEN row_number() OVER (
    ORDER BY store_and_fwd_flag IS NULL, count(*) DESC, store_and_fwd_flag) - 1 END AS flag_index
FROM {{finished_trips}} GROUP BY store_and_fwd_flag, tidy_flag
