WITH RECURSIVE keys (member, code) AS (
    SELECT [product_id, variant_id], 'barcode ' || barcode FROM product_variants
    UNION
    SELECT [product_id, variant_id], 'external ' || external_id FROM product_variants
    UNION
    SELECT [product_id, variant_id], 'barcode ' || barcode
    FROM box_barcodes SEMI JOIN product_variants USING (product_id, variant_id)
),
reachable (member, other) AS (
    SELECT member, member FROM keys
    UNION
    SELECT r.member, b.member FROM reachable r JOIN keys a ON a.member = r.other JOIN keys b ON b.code = a.code
)
SELECT member[1] AS product_id, member[2] AS variant_id, min(other)[1] AS group_product_id,
    min(other)[2] AS group_variant_id, count(*) AS group_size
FROM reachable
GROUP BY member
