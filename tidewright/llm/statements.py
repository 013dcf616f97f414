"""DuckDB reference queries for the jobs that can be expressed in plain SQL. Brute force, so for small tables only."""

from tidewright.llm.url_filters import UNWANTED_HOSTS, UNWANTED_PATHS

NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            list_zip(words, words[2:], words[3:], words[4:])[:greatest(len(words) - 3, 1)],
            lambda four: concat_ws(' ', four[1], four[2], four[3], four[4])
        )) AS shingle
    FROM words
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT
        is_item,
        id,
        row_number() OVER () AS number,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), words AS (
    SELECT is_item, id, number, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS MATERIALIZED (
    SELECT id AS item_id, run, len(run) AS size FROM ahead WHERE is_item AND len(run) = least(n_words, 10)
), tried AS (
    SELECT id AS doc_id, place, run[:size] AS run FROM ahead, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM tried JOIN windows USING (run)
)
SELECT
    d.id AS doc_id,
    len(d.words) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM split d LEFT JOIN hits ON hits.doc_id = d.id
WHERE NOT d.is_item
GROUP BY d.id, len(d.words)
"""

_NEAREST_CENTROIDS_SQL = """
    SELECT vec_id, point, cluster, centroid,
           list_sum(list_transform(point, lambda x, axis: (x - centroid[axis]) * (x - centroid[axis]))) AS distance
    FROM points, {centroids}
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY distance, cluster) = 1
"""

_UPDATED_CENTROIDS_SQL = f"""
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM {{centroids}} LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY axis) AS moved
        FROM (
            SELECT cluster, axis, sum(point[axis]) AS total, count(*) AS n
            FROM ({_NEAREST_CENTROIDS_SQL}), range(1, 65) AS axes(axis)
            GROUP BY ALL
        )
        GROUP BY cluster
    ) USING (cluster)
"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, row_number() OVER () AS number,
           list_transform(embedding, lambda x: try_cast(floor(64 * x::DOUBLE) AS BIGINT)) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), drawn AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1)::INT AS cluster, point AS centroid
    FROM points
    QUALIFY cluster < 16
), once AS MATERIALIZED ({_UPDATED_CENTROIDS_SQL.format(centroids="drawn")}
), twice AS MATERIALIZED ({_UPDATED_CENTROIDS_SQL.format(centroids="once")}
), thrice AS MATERIALIZED ({_UPDATED_CENTROIDS_SQL.format(centroids="twice")})
SELECT
    vec_id,
    cluster,
    distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({_NEAREST_CENTROIDS_SQL.format(centroids="thrice")})
"""

URL_VERDICTS_SQL = rf"""
WITH parts AS MATERIALIZED (
    SELECT
        page_id,
        row_number() OVER () AS number,
        translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract(lowered, '://([^/?#]*)', 1) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(lowered, '(?s)://[^/?#]*(.*)', 1) AS rest
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns AS (
    SELECT true AS in_host, unnest({list(UNWANTED_HOSTS)}) AS pattern
    UNION ALL SELECT false, unnest({list(UNWANTED_PATHS)})
), fitting AS (
    SELECT number, site || prefix AS rule, verdict, NULL AS pattern, NULL AS in_host
    FROM parts, sites
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    UNION ALL
    SELECT number, NULL, 'block', pattern, in_host
    FROM parts, patterns
    WHERE ' ' || if(in_host, host, rest) || ' ' GLOB (
        if(pattern GLOB '[a-z0-9]*', '*[!a-z0-9]', '*') || replace(pattern, '?', '[?]')
        || if(pattern GLOB '*[a-z0-9]', '[!a-z0-9]*', '*')
    )
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM parts LEFT JOIN fitting USING (number)
QUALIFY row_number() OVER (
    PARTITION BY number ORDER BY length(rule) DESC NULLS LAST, length(pattern) DESC, in_host DESC, pattern
) = 1
"""

BENCHMARK_LIKE_SAMPLE_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, in_target, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS in_target, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark)
), features AS MATERIALIZED (
    SELECT number, in_target, unnest(words) AS word FROM texts
), spelled AS (
    SELECT word, list_transform(regexp_extract_all(hex(word), '..'), lambda byte: ('0x' || byte)::BIGINT) AS bytes
    FROM (SELECT DISTINCT word FROM features)
), hashed AS MATERIALIZED (
    -- CRC-32 bit by bit. 3988292384 is its reversed polynomial.
    SELECT word, xor(4294967295, list_reduce(
        flatten(list_transform(bytes, lambda byte: [byte, 0, 0, 0, 0, 0, 0, 0])),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295::BIGINT
    )) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count_if(NOT in_target)::DOUBLE AS s, count_if(in_target)::DOUBLE AS t
    FROM features JOIN hashed USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT number, sum(gain) AS total FROM features JOIN hashed USING (word) JOIN gains USING (bucket) GROUP BY number
), scored AS (
    SELECT doc_id, len(words) AS n_features, coalesce(total, 0)::BIGINT AS weight,
           ('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT::DOUBLE AS h,
           weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (number)
    WHERE NOT in_target
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id, n_features) AS place FROM scored
)
SELECT doc_id, n_features, weight, score,
       if(place <= 10 * count_if(n_features >= 20) OVER () // 100, place, NULL) AS rank
FROM placed
"""

FORMATTED_CONVERSATIONS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS listed,
        string_agg(CASE WHEN role = 'assistant' THEN text ELSE '' END, '' ORDER BY turn NULLS LAST, role, text) AS loss
    FROM turns
    GROUP BY conv_id
)
SELECT
    conv_id,
    n_turns,
    sha256(listed) AS turns_sha256,
    length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256,
    length(listed) + n_turns * (length('<turn><says></turn>') - 1)
        + len(regexp_extract_all(listed, '<\\*(turn|says|/turn)>')) AS formatted_chars
FROM joined
"""
