-- Relations that the statements beside the queries share.
WITH
-- Every distinct payload and stored line, cut into fields. `numbers` holds null where a field is no number.
record_fields AS (
    SELECT
        raw_text,
        trim(raw_text, E' \t\r\n') AS stripped,
        string_split(stripped, ',') AS fields,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
            FOR field IN fields
        ] AS numbers
    FROM (SELECT payload AS raw_text FROM traffic_messages UNION SELECT line FROM record_lines)
),
record_texts AS (
    SELECT
        *,
        numbers[1:1] || numbers[5:41] AS features,
        CASE WHEN stripped <> '' THEN len(fields) ELSE 0 END AS field_count,
        CASE
            WHEN regexp_matches(stripped, '[\r\n]') THEN 'line_break'
            WHEN field_count NOT IN (41, 42) THEN 'field_count'
            WHEN list_contains(fields, '') THEN 'empty_field'
            WHEN list_count(features) < 38 THEN 'bad_number'
        END AS reason
    FROM record_fields
),
records AS MATERIALIZED (
    SELECT raw_text, fields, fields[2] AS protocol_type, fields[3] AS service,
        fields[2] || '.' || fields[3] AS channel, fields[42] AS label, features
    FROM record_texts WHERE reason IS NULL
),
-- Well-formed messages, redeliveries included, and well-formed stored lines.
live AS (
    SELECT row_number() OVER () AS row_no, *,
        to_timestamp(floor(epoch_us(received_at) / 3600e6) * 3600) AS hour_start
    FROM traffic_messages JOIN records ON payload = raw_text
),
captured AS (
    SELECT * FROM record_lines JOIN records ON line = raw_text
),
-- Complete connections.
history AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, [
            duration, src_bytes, dst_bytes, land, wrong_fragment, urgent, hot, num_failed_logins, logged_in,
            num_compromised, root_shell, su_attempted, num_root, num_file_creations, num_shells,
            num_access_files, num_outbound_cmds, is_host_login, is_guest_login, conn_count, srv_count,
            serror_rate, srv_serror_rate, rerror_rate, srv_rerror_rate, same_srv_rate, diff_srv_rate,
            srv_diff_host_rate, dst_host_count, dst_host_srv_count, dst_host_same_srv_rate,
            dst_host_diff_srv_rate, dst_host_same_src_port_rate, dst_host_srv_diff_host_rate,
            dst_host_serror_rate, dst_host_srv_serror_rate, dst_host_rerror_rate, dst_host_srv_rerror_rate
        ]::DOUBLE[] AS features
        FROM connection_history
    )
    WHERE len([value FOR value IN features IF isfinite(value)]) = 38
),
feature_names AS (
    SELECT * FROM unnest([
        'duration', 'src_bytes', 'dst_bytes', 'land', 'wrong_fragment', 'urgent', 'hot', 'num_failed_logins',
        'logged_in', 'num_compromised', 'root_shell', 'su_attempted', 'num_root', 'num_file_creations',
        'num_shells', 'num_access_files', 'num_outbound_cmds', 'is_host_login', 'is_guest_login',
        'conn_count', 'srv_count', 'serror_rate', 'srv_serror_rate', 'rerror_rate', 'srv_rerror_rate',
        'same_srv_rate', 'diff_srv_rate', 'srv_diff_host_rate', 'dst_host_count', 'dst_host_srv_count',
        'dst_host_same_srv_rate', 'dst_host_diff_srv_rate', 'dst_host_same_src_port_rate',
        'dst_host_srv_diff_host_rate', 'dst_host_serror_rate', 'dst_host_srv_serror_rate',
        'dst_host_rerror_rate', 'dst_host_srv_rerror_rate'
    ]) WITH ORDINALITY AS names(feature, place)
),
-- Training lines. `features` is null for a malformed one.
vector_parts AS (
    SELECT
        *,
        trim(line, E' \t\r\n') AS stripped,
        regexp_full_match(stripped, '\[[^\[\]]*\]') AS dense,
        regexp_full_match(stripped, '\( *38 *, *\[ *(\d+ *(, *\d+ *)*)?\] *, *\[[^\[\]]*\] *\)') AS sparse,
        [place::DOUBLE FOR place IN regexp_extract_all(regexp_extract(stripped, '\[(.*?)\]', 1), '\d+')] AS places,
        regexp_extract(stripped, '\[([^\[\]]*)\][ )]*$', 1) AS listed,
        [
            CASE WHEN regexp_full_match(item, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(item AS DOUBLE)) THEN try_cast(item AS DOUBLE) END
            FOR item IN CASE WHEN trim(listed, ' ') = '' THEN [] ELSE string_split(listed, ',') END
        ] AS numbers
    FROM training_lines
),
vector_lines AS (
    SELECT line_id, delivery_no, file_name, sparse,
        CASE
            WHEN list_count(numbers) < len(numbers) THEN NULL
            WHEN dense AND len(numbers) = 38 THEN numbers
            WHEN sparse AND len(numbers) = len(places) AND places = list_sort(list_distinct(places))
                AND coalesce(list_max(places), 0) < 38
                THEN [coalesce(numbers[list_position(places, place)], 0) FOR place IN range(38)]
        END AS features
    FROM vector_parts
),
vectors AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY delivery_no) AS batch_no FROM vector_lines WHERE features IS NOT NULL
),
-- The deployed model.
centers AS MATERIALIZED (
    SELECT * FROM cluster_centers
    WHERE len(center) = 38 AND len([x FOR x IN center IF isfinite(x)]) = 38 AND isfinite(weight) AND weight >= 0
),
stats AS (
    SELECT numbers[1]::BIGINT AS cluster_id, arg_max(numbers[2], line_no) AS mean_distance,
        arg_max(numbers[3], line_no) AS stddev_distance, count(*) AS line_count
    FROM (
        SELECT line_no, [
            CASE WHEN regexp_full_match(item, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(item AS DOUBLE)) THEN try_cast(item AS DOUBLE) END
            FOR item IN string_split(trim(line, E' \t\r\n'), ',')
        ] AS numbers
        FROM cluster_stats_lines
    )
    WHERE len(numbers) = 3 AND list_count(numbers) = 3
        AND numbers[1] = floor(numbers[1]) AND numbers[1] >= 0 AND numbers[1] < 2 ^ 53
    GROUP BY 1
),
-- Records with their nearest deployed centre and its deployed statistics.
scored_live AS (
    SELECT *,
        coalesce(distance > mean_distance, false) AS beyond_mean,
        coalesce(distance > mean_distance + 2 * stddev_distance, false) AS beyond_two_stddevs
    FROM (
        SELECT * FROM live,
            LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM centers)
    ) LEFT JOIN stats USING (cluster_id)
),
scored_messages AS (
    SELECT DISTINCT ON (message_id) * FROM scored_live
),
scored_captured AS (
    SELECT *, coalesce(distance > mean_distance, false) AS beyond_mean
    FROM (
        SELECT * FROM captured,
            LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM centers)
    ) LEFT JOIN stats USING (cluster_id)
),
scored_history AS (
    SELECT *, label <> 'normal.' AS attack
    FROM (
        SELECT * FROM history,
            LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM centers)
    ) LEFT JOIN stats USING (cluster_id)
    WHERE cluster_id IS NOT NULL
),
-- The centres of committed releases, and each distinct live vector's nearest one in every such release.
released_centers AS MATERIALIZED (
    SELECT * REPLACE (CASE WHEN isfinite(mean_distance) AND isfinite(stddev_distance) THEN mean_distance END AS mean_distance)
    FROM model_clusters JOIN model_versions USING (model_version)
    WHERE committed_at IS NOT NULL
        AND len(center) = 38 AND len([x FOR x IN center IF isfinite(x)]) = 38 AND isfinite(weight) AND weight >= 0
),
release_scores AS (
    SELECT features, model_version, unnest(min({
        distance: list_distance(features, center), cluster_id: cluster_id,
        mean_distance: mean_distance, stddev_distance: stddev_distance
    }))
    FROM (SELECT DISTINCT features FROM live), released_centers
    GROUP BY features, model_version
)
