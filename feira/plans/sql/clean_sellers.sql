SELECT * EXCLUDE (seller_key, seller_region) FROM dim_sellers
