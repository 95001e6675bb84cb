-- The card features by position from 1, and then the intercept.
SELECT place,
  CASE place WHEN 29 THEN 'amount' WHEN 30 THEN 'intercept' ELSE 'v' || place END AS term
FROM range(1, 31) places(place)
