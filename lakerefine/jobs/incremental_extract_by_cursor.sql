SELECT *, max(updated_at) OVER () AS new_cursor FROM product_source WHERE updated_at > TIMESTAMP '2022-01-01'
