"""Reports on policies, claims, bookings and customers."""
