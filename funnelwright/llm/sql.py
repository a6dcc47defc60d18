"""What the spelling, infilling and chat queries return, stated in DuckDB SQL over views named like their tables.

The statements share no method with the operators: there is no trie, no secondary sort and no event log in them.
"""

LETTER_RUNS_SQL = """
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
"""

# Reads `occurrences (word)`. Near words meet by what is left of them without one code point.
SPELLING_GROUPS_FROM_OCCURRENCES_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), gaps AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), links AS (
    SELECT a.word, b.word AS near FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM gaps WHERE rest IN (SELECT word FROM words)
), best AS (
    SELECT links.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS near_n
    FROM links JOIN words ON words.word = links.near GROUP BY links.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        CASE WHEN near_n >= 2 * n THEN near END AS form, CASE WHEN near_n >= 2 * n THEN near_n END AS form_n
    FROM words LEFT JOIN best USING (word)
), paths (word, root, onward) AS (
    SELECT word, word, form FROM forms
    UNION ALL SELECT paths.word, forms.word, forms.form FROM paths JOIN forms ON forms.word = paths.onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN paths USING (word) WHERE onward IS NULL
"""

SPELLING_GROUPS_SQL = f"WITH occurrences AS ({LETTER_RUNS_SQL}) SELECT * FROM ({SPELLING_GROUPS_FROM_OCCURRENCES_SQL})"

INFILLING_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n, sha256(concat('1:', doc_id)) AS digest,
        [('0x' || substr(digest, 8 * place + 1, 8))::BIGINT FOR place IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low, greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || left(whole, low) AS head, '<M>' || substr(whole, low + 1, high - low) AS middle,
        '<S>' || substr(whole, high + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE whole END)
        AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

# Reads `turns (conv_id, turn, role, text)`. The template adds 20 code points to a turn, and 4 for each escape.
CHAT_DIGESTS_FROM_TURNS_SQL = r"""
WITH spoken AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        speaker || chr(10) || said || chr(10) AS entry, CASE WHEN speaker = 'assistant' THEN said ELSE '' END AS learned
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(entry, '' ORDER BY turn NULLS LAST, speaker, said)) AS turns_sha256,
    sum(length(learned))::BIGINT AS loss_chars,
    sha256(string_agg(learned, '' ORDER BY turn NULLS LAST, speaker, said)) AS loss_sha256,
    sum(
        20 + length(speaker || said)
        + 4 * len(regexp_extract_all(entry, '&#|</?s>|<unk>|\[/?INST\]|<\|(role|text|endoftext)\|>'))
    )::BIGINT AS formatted_chars
FROM spoken GROUP BY conv_id
"""

CHAT_DIGESTS_SQL = f"WITH turns AS (SELECT * FROM conversations) SELECT * FROM ({CHAT_DIGESTS_FROM_TURNS_SQL})"
