WITH RECURSIVE worded AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]))) AS shingles
    FROM worded WHERE len(words) > 0),
postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, component_id
FROM (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN sets USING (doc_id)
