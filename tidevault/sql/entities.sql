SELECT unnest(['agent', 'booking', 'claim', 'customer', 'policy', 'risk']) AS entity
