-- Status texts that are not exactly a known status, with the status they
-- probably mean (same text after trimming white space, ignoring case).
SELECT status,
       CASE lower(regexp_replace(status, '^[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
           WHEN 'complete' THEN 'Complete'
           WHEN 'shipped' THEN 'Shipped'
           WHEN 'processing' THEN 'Processing'
           WHEN 'cancelled' THEN 'Cancelled'
           WHEN 'returned' THEN 'Returned'
       END AS canonical,
       CAST(count(*) AS BIGINT) AS item_count
FROM order_items
WHERE status IS NOT NULL AND status NOT IN ('Complete', 'Shipped', 'Processing', 'Cancelled', 'Returned')
GROUP BY status
ORDER BY status
