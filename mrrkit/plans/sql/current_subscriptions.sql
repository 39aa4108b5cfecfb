SELECT * FROM subscription_history WHERE is_current AND livemode AND status <> 'incomplete_expired'
