"""Models trained on bookings: risk scores, expected rates, demand and customer segments."""
