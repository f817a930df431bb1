coalesce(transaction_type IN ('scam', 'phishing'), false)
