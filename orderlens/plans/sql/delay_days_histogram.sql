SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + (b.bin - 1) * s.w AS bin_lo,
  CASE WHEN b.bin = 40 THEN s.hi ELSE s.lo + b.bin * s.w END AS bin_hi,
  count(v.x) AS n
FROM (
  SELECT lo, hi, (hi - lo) / 40.0 AS w FROM (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
      CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM (SELECT delay_days AS x FROM delivery_rows WHERE delay_days IS NOT NULL)
  ) WHERE lo IS NOT NULL
) s
CROSS JOIN range(1, 41) b(bin)
LEFT JOIN (SELECT delay_days AS x FROM delivery_rows WHERE delay_days IS NOT NULL) v
  ON least(floor((v.x - s.lo) / s.w) + 1, 40) = b.bin
GROUP BY b.bin, s.lo, s.hi, s.w
