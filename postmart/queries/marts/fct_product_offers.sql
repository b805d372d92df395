-- uses: valid_messages
-- Words that open no offer are matched too and then dropped, so that no offer starts within one.
-- A comma before four digits is no thousands comma, and gets a space to say so.
WITH found AS (
    SELECT *, list_filter(
        regexp_extract_all(
            regexp_replace(lower(replace(message_text, 'İ', 'i̇')), ',([0-9]{4})', ', \1', 'g'),
            format(
                '\pL{0}*(?:{1}{2} ?(?:mg|ml|g)(?:{1}\pL{0}*)?)?{1}price{1}{2}%?|{0}+',
                '[\p{L}\p{M}\p{Nd}]', '[ \t*,:]+', '[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?'
            )
        ),
        lambda part: regexp_matches(part, '[ \t*,:].*[0-9]$')
    ) AS offers
    FROM valid_messages
), parts AS (
    SELECT *, generate_subscripts(offers, 1) AS place, regexp_extract(
        unnest(offers),
        '^([^ \t*,:]+)[ \t*,:]+(?:([0-9.,]+ ?m?[gl])[ \t*,:]+(?:([^ \t*,:]+)[ \t*,:]+)?)?price[ \t*,:]+([0-9.,]+)$',
        ['product', 'strength', 'form', 'price']
    ) AS offer
    FROM found
)
SELECT
    row_id, place::INT AS offer_position, channel_name, message_id, message_date,
    offer.product AS product,
    nullif(replace(offer.strength, ' ', ''), '') AS strength,
    nullif(offer.form, '') AS form,
    replace(offer.price, ',', '')::DOUBLE AS price
FROM parts
