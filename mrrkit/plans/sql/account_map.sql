SELECT DISTINCT account_id, subscription_id FROM crm_subscription_links WHERE subscription_id IS NOT NULL
