-- uses: fct_product_offers
SELECT
    product,
    count(*) AS offer_count,
    count(DISTINCT channel_name) AS channel_count,
    count(DISTINCT (product, strength, form)) AS variant_count,
    min(price) AS min_price,
    median(round(price, 2)) AS median_price,
    max(price) AS max_price,
    first(channel_name ORDER BY price, channel_name) AS cheapest_channel
FROM fct_product_offers
GROUP BY product
