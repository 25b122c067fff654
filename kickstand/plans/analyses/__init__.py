"""Read-only analyses of the warehouse.

For dimensions that grow with the business (customers, motorcycles, branches), bookings are
aggregated by key before the join. The join then sees one row per key, which avoids skew from
high-volume agency accounts or hub branches.
"""
