SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp FROM products
