SELECT unnest(['dim_level', 'dim_profile', 'dim_domain', 'dim_track']) AS dimension
