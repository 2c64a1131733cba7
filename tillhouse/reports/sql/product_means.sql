-- The mean is worked out in whole millionths, because dividing decimals would give a double.
SELECT product_id, sum(sale) AS summed, count(sale) AS n,
       (sign(summed) * (((abs(summed) * 2000000)::HUGEINT + n) // (2 * n)) * 0.000001)::DECIMAL(14, 6) AS avg_sale
FROM sales_fact
GROUP BY product_id
