"""Graph analytics on order data: product co-purchases and customer identity resolution."""
