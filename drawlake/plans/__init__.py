"""DataFrame-to-DataFrame plans: the campaign's layers, reports and checks."""
