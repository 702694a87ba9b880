SELECT md5(o_orderkey::VARCHAR) AS order_hash_key, o_orderkey, o_totalprice,
    md5(c_custkey::VARCHAR) AS customer_hash_key, o_orderdate AS load_date
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
