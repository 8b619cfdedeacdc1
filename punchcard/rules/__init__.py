"""Jobs that apply the programme's business rules: points, tiers, coupons and seeded experiments."""
