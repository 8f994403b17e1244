WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents
    UNION ALL
    SELECT NULL, true, text FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), bits AS (
    -- CRC-32 takes each byte from its lowest bit on.
    SELECT word, list_transform(range(8 * strlen(word)),
                                lambda i: get_bit(encode(word)::BIT, xor(i, 7)::INTEGER)::BIGINT) AS bits
    FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    SELECT word, xor(4294967295, list_reduce(
               bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295
           )) % 10000 AS bucket
    FROM bits
), features AS (
    SELECT doc_id, is_target, bucket FROM words JOIN buckets USING (word)
), counts AS (
    SELECT bucket, count_if(is_target)::DOUBLE AS t, count_if(NOT is_target)::DOUBLE AS s
    FROM features
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN (SELECT * FROM features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
