SELECT DISTINCT product.product_id AS product_id, product.name AS product_name,
  CASE WHEN lower(product.name) LIKE '%chat%' THEN 'Chat'
       WHEN lower(product.name) LIKE '%feed%' THEN 'Feed'
       WHEN lower(product.name) LIKE '%video%' THEN 'Video'
       WHEN lower(product.name) LIKE '%moderation%' THEN 'Moderation'
       WHEN lower(product.name) LIKE 'v2_%' THEN 'Feed'
       ELSE 'Other' END AS product_type
FROM prices WHERE product IS NOT NULL AND product.livemode
