-- uses: sales_fact_build
SELECT p.*, count(*) AS lines, sum(discount_amount)::DECIMAL(18, 2) AS discounts,
       sum(net_amount)::DECIMAL(18, 2) AS net_sales
FROM sales_fact_build JOIN (
    VALUES ('PROMO10', '10% off basket', 'basket', 0.10::DECIMAL(5, 2)), ('WEEKEND15', 'Weekend 15%', 'basket', 0.15),
           ('LOYAL20', 'Loyalty members 20%', 'loyalty', 0.20), ('FLASH25', 'Flash sale 25%', 'flash', 0.25),
           ('NONE', 'No promotion', 'none', 0.00)
) p(promo_code, promo_name, promo_type, discount_pct) ON promotion_sk = md5(promo_code)
GROUP BY ALL
