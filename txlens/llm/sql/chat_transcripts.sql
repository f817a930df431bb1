WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
),
logged AS (
    SELECT
        conv_id,
        list(
            '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10)
            ORDER BY turn NULLS LAST, sha256(length(role) || ':' || role || ':' || text)
        ) AS lines
    FROM turns
    GROUP BY conv_id
),
continued AS (
    SELECT lines[:taken] AS lines FROM logged, unnest(range(1, len(lines))) AS prefixes(taken)
),
maximal AS (
    SELECT max(conv_id) AS conv_id, lines, count(*) AS copies
    FROM logged ANTI JOIN continued USING (lines)
    GROUP BY lines
)
SELECT
    conv_id,
    skipped // 4096 AS part,
    len(lines) AS n_turns,
    copies,
    array_to_string(lines[skipped + 1:skipped + 4096], '') AS text
FROM maximal, unnest(range(0, len(lines), 4096)) AS parts(skipped)
