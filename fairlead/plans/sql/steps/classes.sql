SELECT unnest(['A', 'B', 'C']) AS lead_class, unnest([1, 2, 3]) AS position
