SELECT i.invoice_id, u.coupon_id, c.percent_off, c.amount_off
FROM invoices i CROSS JOIN UNNEST(i.coupon_ids) AS u(coupon_id)
JOIN coupons c ON c.coupon_id = u.coupon_id AND c.livemode
