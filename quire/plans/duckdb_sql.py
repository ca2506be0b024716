"""DuckDB SQL that states what some jobs return, used by the tests as an oracle.

Each constant is a complete query over the raw tables registered as views
under their own names. Shared sub-queries are written once as CTE text.
"""

# Current documents: the winning version per path, when it is a readable,
# visible, top-level file; one leading byte-order mark removed.
CURRENT_DOCUMENTS_CTE = r"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_path
      ORDER BY modified_at DESC, arrived_at DESC, batch_id DESC) AS rn
    FROM corpus_files) WHERE rn = 1
),
current_documents AS (
  SELECT doc_path, doc_name,
         CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text,
         n_bytes, modified_at
  FROM latest
  WHERE text IS NOT NULL AND text <> ''
    AND NOT starts_with(doc_name, '.') AND NOT starts_with(doc_name, '_')
    AND regexp_full_match(doc_path, '/[^/]+/[^/]+/[^/]+/[^/]+')
)"""

LINES_CTE = r"""
split AS (
  SELECT doc_path, doc_name,
         string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr
  FROM current_documents
),
lines AS (
  SELECT doc_path, doc_name, i AS line_no, arr[i] AS line
  FROM (SELECT doc_path, doc_name, arr, unnest(range(1, len(arr) + 1)) AS i FROM split)
)"""

TFIDF_CTE = r"""
toks AS (
  SELECT doc_path, doc_name, regexp_extract_all(text, '[a-zA-Z]+') AS t FROM current_documents
),
counts AS (
  SELECT doc_path, any_value(doc_name) AS doc_name, lower(term) AS term, count(*) AS n,
         any_value(len(t)) AS doc_len
  FROM (SELECT doc_path, doc_name, t, unnest(t) AS term FROM toks)
  GROUP BY doc_path, lower(term)
),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
ndocs AS (SELECT count(*) AS n_docs FROM current_documents),
scores AS (
  SELECT c.term, c.doc_path, c.doc_name, c.n, c.n / c.doc_len AS tf, d.df,
         (c.n / c.doc_len) * log10(ndocs.n_docs / d.df) AS tfidf
  FROM counts c JOIN dfs d USING (term), ndocs
),
ranked AS (
  SELECT term, row_number() OVER (PARTITION BY term
           ORDER BY tfidf DESC, tf DESC, doc_path) AS rank,
         doc_path, doc_name, tf, tfidf
  FROM scores
)"""

INGEST_CORPUS_FOLDER_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """
SELECT doc_path, doc_name, text, n_bytes, modified_at FROM current_documents"""

NUMBER_LINES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + """
SELECT doc_path, line_no, line FROM lines"""

TFIDF_SCORES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + """
SELECT term, doc_path, doc_name, n, tf, df, tfidf FROM scores"""

RANKED_INDEX_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + """
SELECT term, rank, doc_path, doc_name, tf, tfidf FROM ranked"""

INVERSE_DOC_FREQUENCY_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + """
SELECT term, df, n_docs, log10(n_docs / df) AS idf FROM dfs, ndocs"""

DOC_LENGTHS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + """
SELECT d.doc_path, len(regexp_extract_all(d.text, '[a-zA-Z]+')) AS doc_len,
       s.n_lines, length(d.text) AS n_chars
FROM current_documents d
JOIN (SELECT doc_path, len(arr) AS n_lines FROM split) s USING (doc_path)"""

TERM_STATISTICS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + """
SELECT term, sum(n) AS cf, count(*) AS df, max(n) AS max_n,
       sum(n) / (SELECT sum(n) FROM counts) AS share
FROM counts GROUP BY term"""

QUERIES_CTE = r"""
queries AS (
  SELECT DISTINCT q AS query FROM (
    SELECT regexp_replace(query, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS q
    FROM search_requests WHERE query IS NOT NULL)
  WHERE length(q) BETWEEN 1 AND 200
)"""

KEYWORD_SEARCH_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + "," + TFIDF_CTE + "," + QUERIES_CTE + """,
hits AS (
  SELECT q.query, r.rank, r.doc_path, r.doc_name, r.tfidf
  FROM queries q JOIN ranked r ON r.term = q.query
),
matching AS (
  SELECT h.query, h.doc_path, l.line_no
  FROM hits h JOIN lines l USING (doc_path)
  WHERE contains(lower(l.line), lower(h.query))
),
firsts AS (
  SELECT query, doc_path, min(line_no) AS first_no,
         list(line_no ORDER BY line_no)[1:3] AS match_lines
  FROM matching GROUP BY query, doc_path
)
SELECT h.query, h.rank, h.doc_path, h.doc_name, h.tfidf,
       coalesce(p.line, '') AS prev_line, l.line, coalesce(nx.line, '') AS next_line,
       f.match_lines
FROM hits h
JOIN firsts f USING (query, doc_path)
JOIN lines l ON l.doc_path = h.doc_path AND l.line_no = f.first_no
LEFT JOIN lines p ON p.doc_path = h.doc_path AND p.line_no = f.first_no - 1
LEFT JOIN lines nx ON nx.doc_path = h.doc_path AND nx.line_no = f.first_no + 1"""

# Unicode White_Space as an RE2 class (RE2 has no White_Space property).
WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The word-count tokens of a text: punctuation and symbols deleted, lower-cased.
# DuckDB uses simple case mappings, so two rules of the full default mapping
# are spelled out: İ becomes i + U+0307, and a capital sigma that ends a word
# (after a letter, not before one) becomes the final form ς.
WORD_COUNT_CTE = r"""
wc AS (
  SELECT term, count(*) AS n FROM (
    SELECT unnest(regexp_extract_all(
      lower(regexp_replace(replace(regexp_replace(text, '[\p{P}\p{S}]', '', 'g'), 'İ', 'i' || chr(775)),
                           '([\p{L}\p{M}])Σ([^\p{L}\p{M}]|$)', '\1ς\2', 'g')),
      '[^ \t\n\r\f]+')) AS term
    FROM current_documents)
  GROUP BY term
)"""

CORPUS_WORD_COUNT_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + WORD_COUNT_CTE + """
SELECT term, n FROM wc"""

WORD_COUNT_WITHOUT_STOP_WORDS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + WORD_COUNT_CTE + r""",
stops AS (
  SELECT DISTINCT regexp_replace(lower(replace(regexp_replace(word, '[\p{P}\p{S}]', '', 'g'), 'İ', 'i' || chr(775))),
                                 '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS term
  FROM stop_words WHERE list_name = 'long'
)
SELECT term, n FROM wc WHERE term NOT IN (SELECT term FROM stops WHERE term <> '')"""

LINE_TOKENS_CTE = r"""
ltoks AS (
  SELECT doc_path, doc_name, line_no, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS term FROM lines
)"""

LINE_POSTINGS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + "," + LINE_TOKENS_CTE + """
SELECT term, doc_path, any_value(doc_name) AS doc_name, list(line_no ORDER BY line_no) AS line_nos
FROM ltoks GROUP BY term, doc_path"""

INVERTED_INDEX_COLON_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + "," + LINE_TOKENS_CTE + """,
by_name AS (
  SELECT term, doc_name,
         '[' || doc_name || ':' || string_agg(' ' || line_no || ' ', '' ORDER BY line_no) || ']' AS piece
  FROM ltoks GROUP BY term, doc_name
)
SELECT term, string_agg(piece, '' ORDER BY doc_name COLLATE "C") AS entry FROM by_name GROUP BY term"""

INVERTED_INDEX_SPACE_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + "," + LINE_TOKENS_CTE + """,
by_name AS (
  SELECT term, doc_name,
         '[ ' || doc_name || string_agg(' ' || line_no || ' ', '' ORDER BY line_no) || ']' AS piece
  FROM ltoks GROUP BY term, doc_name
)
SELECT term, string_agg(piece, '' ORDER BY doc_name COLLATE "C") AS entry FROM by_name GROUP BY term"""

CATALOG_AND_MAP_INDEX_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + "," + LINE_TOKENS_CTE + """,
by_name AS (
  SELECT term, doc_name, doc_name || '=[' || string_agg(CAST(line_no AS VARCHAR), ', ' ORDER BY line_no) || ']' AS piece
  FROM ltoks GROUP BY term, doc_name
)
SELECT term, '{' || string_agg(piece, ', ' ORDER BY doc_name COLLATE "C") || '}' AS entry FROM by_name GROUP BY term"""

CORPUS_SUMMARY_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + """,
runs AS (SELECT unnest(regexp_extract_all(text, '[a-zA-Z]+')) AS t FROM current_documents)
SELECT (SELECT count(*) FROM current_documents) AS n_documents,
       (SELECT count(*) FROM latest WHERE text IS NULL) AS n_quarantined,
       (SELECT count(*) FROM lines) AS n_lines,
       (SELECT count(*) FROM runs) AS n_letter_tokens,
       (SELECT count(DISTINCT t) FROM runs) AS n_terms_cased,
       (SELECT count(DISTINCT lower(t)) FROM runs) AS n_terms_lower,
       (SELECT sum(length(text)) FROM current_documents) AS n_chars"""

COLLIDING_FILE_NAMES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """
SELECT doc_name, count(*) AS n_docs, count(DISTINCT split_part(doc_path, '/', 3)) AS n_collections
FROM current_documents GROUP BY doc_name HAVING count(*) >= 2"""

EXACT_DUPLICATE_DOCUMENTS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """
SELECT doc_path, min(doc_path) OVER (PARTITION BY text) AS group_id, count(*) OVER (PARTITION BY text) AS group_size
FROM current_documents QUALIFY count(*) OVER (PARTITION BY text) >= 2"""

FILE_VERSION_HISTORY_SQL = """
SELECT f.doc_path, count(*) AS n_rows, count(DISTINCT modified_at) AS n_versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM corpus_files g WHERE g.doc_path = f.doc_path)) AS n_redelivered,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       EXISTS (SELECT 1 FROM corpus_files r, corpus_files s
               WHERE r.doc_path = f.doc_path AND s.doc_path = f.doc_path
                 AND r.modified_at < s.modified_at AND r.arrived_at > s.arrived_at) AS stale_arrival
FROM corpus_files f GROUP BY f.doc_path"""

LATE_FILE_VERSIONS_SQL = """
SELECT DISTINCT r.doc_path, r.modified_at, r.arrived_at, r.batch_id,
       max(s.modified_at) OVER (PARTITION BY r.doc_path, r.modified_at, r.arrived_at, r.batch_id) AS newer_modified_at
FROM corpus_files r JOIN corpus_files s
  ON s.doc_path = r.doc_path AND s.modified_at > r.modified_at AND s.arrived_at < r.arrived_at"""

MANIFEST_CTE = r"""
ml AS (SELECT manifest_name, line_no, raw_line, regexp_replace(raw_line, '\r$', '') AS l FROM manifest_lines),
parsed AS (
  SELECT manifest_name, line_no, raw_line,
         regexp_replace(split_part(l, chr(9), 1), '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS doc_name,
         regexp_replace(substr(l, strpos(l, chr(9)) + 1), '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS doc_path,
         strpos(l, chr(9)) > 0 AS has_tab,
         regexp_replace(l, '^""" + WS + "+|" + WS + r"""+$', '', 'g') = '' OR starts_with(l, '#') AS skipped
  FROM ml
),
entries AS (
  SELECT manifest_name, line_no, doc_name, doc_path FROM parsed
  WHERE NOT skipped AND has_tab AND doc_name <> '' AND doc_path <> ''
)"""

READ_CATALOG_MANIFEST_SQL = "WITH " + MANIFEST_CTE + """
SELECT * FROM entries"""

DUPLICATE_MANIFEST_ENTRIES_SQL = "WITH " + MANIFEST_CTE + """
SELECT doc_path, count(*) AS n_entries, count(DISTINCT manifest_name) AS n_manifests, count(DISTINCT doc_name) AS n_names
FROM entries GROUP BY doc_path HAVING count(*) >= 2"""

CATALOG_DOCUMENTS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + MANIFEST_CTE + """
SELECT d.doc_path, d.doc_name, d.text, e.n_manifests
FROM current_documents d
JOIN (SELECT doc_path, count(DISTINCT manifest_name) AS n_manifests FROM entries GROUP BY doc_path) e USING (doc_path)"""

CATALOG_MISSING_FILES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + MANIFEST_CTE + """
SELECT manifest_name, line_no, doc_name, doc_path,
       CASE WHEN doc_path IN (SELECT doc_path FROM corpus_files) THEN 'skipped' ELSE 'absent' END AS reason
FROM entries WHERE doc_path NOT IN (SELECT doc_path FROM current_documents)"""

# A finite decimal literal, checked before the cast.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

RANK_SCORE_FILE_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, regexp_replace(raw_line, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM score_lines
), g AS (
  SELECT file_name, line_no, CASE WHEN s = '' THEN [] ELSE string_split_regex(s, '[ \t]+') END AS f FROM f
), v AS (
  SELECT file_name, line_no, f[1] AS term, f[2] AS doc_name, TRY_CAST(f[3] AS DOUBLE) AS score
  FROM g WHERE len(f) = 3 AND regexp_matches(f[3], '""" + DECIMAL_RE + r"""')
    AND isfinite(TRY_CAST(f[3] AS DOUBLE))
)
SELECT file_name, line_no, term, doc_name, score,
       row_number() OVER (PARTITION BY file_name, term ORDER BY score DESC, doc_name COLLATE "C", line_no) AS rank
FROM v"""

RANKED_FILE_CTE = r"""
rf AS (
  SELECT file_name, line_no, string_split(regexp_replace(raw_line, '\r$', ''), '/') AS f FROM ranked_lines
), rv AS (
  SELECT file_name, line_no, f[1] AS term, f[2] AS doc_name, TRY_CAST(f[3] AS DOUBLE) AS score
  FROM rf WHERE len(f) = 3 AND f[1] <> '' AND regexp_matches(f[3], '""" + DECIMAL_RE + r"""')
    AND isfinite(TRY_CAST(f[3] AS DOUBLE))
), rparsed AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, term ORDER BY line_no) AS rank FROM rv
)"""

PARSE_RANKED_FILE_SQL = "WITH " + RANKED_FILE_CTE + """
SELECT file_name, line_no, term, doc_name, score, rank FROM rparsed"""

LOOKUP_IN_RANKED_FILE_SQL = "WITH " + RANKED_FILE_CTE + "," + QUERIES_CTE + """
SELECT q.query, r.file_name, r.rank, r.doc_name, r.score FROM queries q JOIN rparsed r ON r.term = q.query"""

DEDUPED_LOG_CTE = r"""
dl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY logged_at, query IS NULL, query COLLATE "C", received_at, client_id COLLATE "C",
             elapsed_ms IS NULL, elapsed_ms) AS rn
    FROM search_requests)
  WHERE rn = 1
),
rq AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         regexp_replace(query, '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS t
  FROM dl
),
rc AS (
  SELECT *, CASE WHEN length(t) BETWEEN 1 AND 200 THEN t END AS clean,
         CASE WHEN query IS NULL THEN 'missing' WHEN length(t) = 0 THEN 'empty'
              WHEN length(t) > 200 THEN 'too_long' END AS reason
  FROM rq
)"""

INVALID_QUERIES_REPORT_SQL = "WITH " + DEDUPED_LOG_CTE + """
SELECT reason, count(*) AS n_requests FROM rc WHERE reason IS NOT NULL GROUP BY reason"""

DEDUPE_SEARCH_LOG_SQL = "WITH " + DEDUPED_LOG_CTE + """
SELECT request_id, received_at, logged_at, client_id, query, elapsed_ms FROM dl"""

TOP_QUERIES_DAILY_SQL = "WITH " + DEDUPED_LOG_CTE + """,
c AS (SELECT day, clean AS query, count(*) AS n_requests FROM rc WHERE clean IS NOT NULL GROUP BY day, clean)
SELECT day, rank, query, n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, query COLLATE "C") AS rank FROM c)
WHERE rank <= 20"""

SEARCH_LATENCY_PERCENTILES_SQL = "WITH " + DEDUPED_LOG_CTE + """
SELECT day, count(*) AS n_measured,
       quantile_disc(elapsed_ms, 0.5) AS p50, quantile_disc(elapsed_ms, 0.95) AS p95,
       quantile_disc(elapsed_ms, 0.99) AS p99, max(elapsed_ms) AS max_ms
FROM rc WHERE elapsed_ms IS NOT NULL GROUP BY day"""

ZERO_RESULT_RATE_DAILY_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + "," + DEDUPED_LOG_CTE + """
SELECT day, count(*) AS n_requests, count(clean) AS n_valid,
       count(*) FILTER (WHERE clean IS NOT NULL AND clean NOT IN (SELECT term FROM dfs)) AS n_unanswered,
       CASE WHEN count(clean) > 0 THEN
         (count(*) FILTER (WHERE clean IS NOT NULL AND clean NOT IN (SELECT term FROM dfs))) / count(clean) END
         AS unanswered_share
FROM rc GROUP BY day"""

CLIENT_SEARCH_SUMMARY_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + "," + DEDUPED_LOG_CTE + """
SELECT client_id, count(*) AS n_requests, count(DISTINCT clean) AS n_queries,
       count(*) FILTER (WHERE clean IS NOT NULL AND clean NOT IN (SELECT term FROM dfs)) AS n_unanswered,
       count(*) FILTER (WHERE clean IS NULL) AS n_invalid,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM rc GROUP BY client_id"""

ALL_REQUESTS_CTE = r"""
aq AS (
  SELECT request_id, client_id,
         regexp_replace(query, '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS t
  FROM search_requests WHERE query IS NOT NULL
),
av AS (SELECT request_id, client_id, t AS query FROM aq WHERE length(t) BETWEEN 1 AND 200)"""

QUERY_HIT_COUNTS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + "," + ALL_REQUESTS_CTE + """
SELECT query, count(DISTINCT request_id) AS n_requests, count(DISTINCT client_id) AS n_clients,
       coalesce(any_value(d.df), 0) AS n_docs
FROM av LEFT JOIN dfs d ON d.term = av.query GROUP BY query"""

UNMATCHED_QUERIES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + "," + ALL_REQUESTS_CTE + """
SELECT query, count(DISTINCT request_id) AS n_requests FROM av
WHERE query NOT IN (SELECT term FROM dfs) GROUP BY query"""

BOILERPLATE_LINES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + """,
v AS (SELECT doc_path, regexp_replace(line, '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS line FROM lines)
SELECT line, count(DISTINCT doc_path) AS n_docs, count(*) AS n_occurrences
FROM v WHERE line <> '' GROUP BY line HAVING count(DISTINCT doc_path) >= 5"""

GREP_LINES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + LINES_CTE + """
SELECT doc_path, line_no, line FROM lines WHERE regexp_matches(line, '(?i)e-?mail')"""

# Scores within a relative 1e-12 of their neighbour count as equal.
DOC_TOP_TERMS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + """,
steps AS (
  SELECT *, coalesce(tfidf < lag(tfidf) OVER (PARTITION BY doc_path ORDER BY tfidf DESC) * (1 - 1e-12), false)::INT AS lower_score
  FROM scores WHERE tfidf > 0
),
ties AS (SELECT *, sum(lower_score) OVER (PARTITION BY doc_path ORDER BY tfidf DESC) AS tie FROM steps)
SELECT doc_path, term_rank, term, tfidf FROM (
  SELECT doc_path, term, tfidf,
         row_number() OVER (PARTITION BY doc_path ORDER BY tie, n DESC, term COLLATE "C") AS term_rank
  FROM ties)
WHERE term_rank <= 10"""

DOCUMENT_VECTORS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + "," + TFIDF_CTE + """
SELECT doc_path, count(*) AS n_terms, sqrt(sum(tfidf * tfidf)) AS norm,
       list({'term': term, 'tfidf': tfidf} ORDER BY term COLLATE "C") AS vector
FROM scores GROUP BY doc_path"""

TEXT_ANOMALY_REPORT_SQL = "WITH " + CURRENT_DOCUMENTS_CTE.replace(
    "CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text", "text"
) + r""",
k AS (
  SELECT doc_path, text,
         CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS body,
         strpos(text, chr(13) || chr(10)) > 0 AS has_crlf,
         strpos(replace(text, chr(13) || chr(10), ''), chr(13)) > 0 AS has_cr,
         strpos(replace(text, chr(13) || chr(10), ''), chr(10)) > 0 AS has_lf
  FROM current_documents
)
SELECT doc_path, starts_with(text, chr(65279)) AS has_bom,
       CASE WHEN has_crlf::INT + has_cr::INT + has_lf::INT = 0 THEN 'none'
            WHEN has_crlf::INT + has_cr::INT + has_lf::INT > 1 THEN 'mixed'
            WHEN has_crlf THEN 'crlf' WHEN has_cr THEN 'cr' ELSE 'lf' END AS line_breaks,
       ends_with(text, chr(10)) OR ends_with(text, chr(13)) AS final_break,
       strpos(text, chr(9)) > 0 AS has_tab, strpos(text, chr(160)) > 0 AS has_nbsp,
       regexp_matches(body, '[^\x00-\x7F]') AS non_ascii,
       regexp_matches(text, '[a-zA-Z]') AS has_letters,
       list_max(list_transform(string_split_regex(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'), lambda x: length(x))) AS longest_line
FROM k"""
