SELECT * FROM billing_customers WHERE email IS NULL OR NOT ends_with(lower(email), '@internal.example')
