"""Treasury analytics on the account and customer data underlying the report."""
