"""Expected-result SQL (DuckDB dialect) stating what the named queries return.

Each constant is a query over tables registered under their names
(articles, section_rows, annotation_log, deliveries) and is used by the tests
to check the Spark queries row for row. The snippets below spell the text
rules once; they mirror the rule descriptions, not the Spark code.
"""

from summcorpus.functions.sections import KEYWORDS, TYPE_DICTIONARIES

WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
LED_RE = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\t-\r\x1c-\x20\x85\p{Z}]"
MARKS = '.,;:!?*&()[]{}|"'
KW_CASE = "CASE w " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in KEYWORDS.items()) + " END"
KW_LIST = ", ".join(f"'{k}'" for k in KEYWORDS)


def body(col):
    return f"coalesce(array_to_string({col}, ' '), '')"


def led(text):
    return f"(len(regexp_extract_all({text}, '{LED_RE}')) + 2)"


def px(text):
    return f"((length({text}) + 4) // 5 + 1)"


def pw(text):
    return f"(len(regexp_extract_all({text}, '[^\\t-\\r\\x1c-\\x20\\x85\\p{{Z}}]+')) + 1)"


def clean_h(h):
    return f"translate({h}, '{MARKS}', '{' ' * len(MARKS)}')"


def lower_py(x):
    # Python and Java lower-case the dotted capital I to 'i' plus a combining dot.
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def words(h):
    return f"regexp_split_to_array({lower_py(clean_h(h))}, '{WS}+')"


def sec_type(h):
    return f"list_filter(list_transform({words(h)}, lambda w: {KW_CASE}), lambda t: t IS NOT NULL)[-1]"


def matches(names, keywords=KW_LIST):
    return (f"coalesce(list_bool_or(list_transform({names}, lambda h: "
            f"len(list_filter({words('h')}, lambda w: w IN ({keywords}))) > 0)), false)")


def clean_sentence(s):
    out = s
    for pat in ["<S> ", " </S>", " @xcite", r" @xmath\p{Nd}+", "<S>", "</S>", "@xcite", r"@xmath\p{Nd}+"]:
        out = f"regexp_replace({out}, '{pat}', '', 'g')"
    return out


def strip_ws(x):
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x):
    return f"regexp_full_match({x}, '{WS}*')"


def normalize(h):
    return strip_ws(f"regexp_replace({lower_py(clean_h(h))}, '{WS}+', ' ', 'g')")


def flat(col):
    return f"regexp_replace({body(col)}, '</?S>', '', 'g')"


ANNOTATED_COLUMNS = f"""article_id, article_text, abstract_text, labels,
    list_transform(section_names, lambda h: {clean_h('h')}) AS section_names, sections,
    {led(body('article_text'))}::INT AS led_tokens, {px(body('article_text'))}::INT AS px_tokens"""

ANNOTATED = f"(SELECT {ANNOTATED_COLUMNS} FROM articles WHERE origin = 'orig_train.txt')"

CLEAN_HEADINGS_SQL = f"SELECT article_id, list_transform(section_names, lambda h: {clean_h('h')}) AS section_names FROM articles"

SECTION_TYPE_LOOKUP_SQL = f"""
SELECT article_id, position::INT AS position, heading, {sec_type('heading')} AS section_type FROM (
  SELECT article_id, unnest(section_names) AS heading, generate_subscripts(section_names, 1) AS position
  FROM articles WHERE section_names IS NOT NULL)"""

CLEAN_ABSTRACTS_SQL = f"SELECT article_id, list_transform(abstract_text, lambda s: {clean_sentence('s')}) AS abstract_text FROM articles"

JOIN_SENTENCES_SQL = f"SELECT article_id, {body('article_text')} AS body, {body('abstract_text')} AS abstract FROM articles"

FLATTEN_TEXT_SQL = f"SELECT article_id, split, section_id, {flat('section_text')} AS section_text, {flat('summary')} AS summary FROM section_rows"

DROP_STRUCTURE_SQL = "SELECT article_id, origin, article_text, abstract_text FROM articles"

TOKEN_COUNTS_SQL = f"SELECT article_id, {led(body('article_text'))}::INT AS led_tokens, {px(body('article_text'))}::INT AS px_tokens FROM articles"

TOKEN_COUNT_MATRIX_SQL = f"""SELECT article_id, split, section_id,
  {led(flat('summary'))}::INT AS led_sum, {led(flat('section_text'))}::INT AS led_text,
  {px(flat('summary'))}::INT AS px_sum, {px(flat('section_text'))}::INT AS px_text,
  {pw(flat('summary'))}::INT AS p_sum, {pw(flat('section_text'))}::INT AS p_text
FROM section_rows"""

EXPLODE_SECTIONS_SQL = f"""
SELECT article_id, position::INT AS position, heading, coalesce({sec_type('heading')}, 'o') AS section_type, section_text, summary FROM (
  SELECT article_id, position, section_names[position] AS heading, section_text, summary FROM (
    SELECT article_id, section_names, unnest(sections) AS section_text, generate_subscripts(sections, 1) AS position,
           abstract_text AS summary
    FROM articles WHERE sections IS NOT NULL))"""

ANNOTATE_CORPUS_SQL = f"SELECT * FROM {ANNOTATED}"

TOKEN_BUDGET_FILTER_SQL = f"SELECT article_id, led_tokens, px_tokens FROM {ANNOTATED} WHERE led_tokens <= 16384 AND px_tokens <= 16384"

SECTION_KEYWORD_FILTER_SQL = f"SELECT article_id, section_names FROM {ANNOTATED} WHERE {matches('section_names')}"

FILTER_FUNNEL_SQL = f"""SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE led_tokens <= 16384 AND px_tokens <= 16384) AS n_within_budget,
  count(*) FILTER (WHERE led_tokens <= 16384 AND px_tokens <= 16384 AND {matches('section_names')}) AS n_with_heading
FROM {ANNOTATED}"""

FILTER_LOG_SQL = f"""WITH f AS ({FILTER_FUNNEL_SQL}),
l AS (SELECT 1 AS position, 'Total number of articles in countedTokens: ' AS label, n_rows AS value FROM f
      UNION ALL SELECT 2, 'Number of articles <= 16384 tokens: ', n_within_budget FROM f
      UNION ALL SELECT 3, 'Number of articles with DANCER section match: ', n_with_heading FROM f)
SELECT position::INT AS position, label, value::BIGINT AS value, label || value::VARCHAR AS line FROM l"""

BUDGET_SWEEP_SQL = f"""SELECT b.budget::INT AS budget,
  count(a.article_id) FILTER (WHERE a.led_tokens <= b.budget AND a.px_tokens <= b.budget) AS within_budget,
  count(a.article_id) FILTER (WHERE a.led_tokens <= b.budget AND a.px_tokens <= b.budget AND a.m) AS with_heading
FROM (VALUES (512), (1024), (2048), (4096), (8192), (16384), (32768)) b(budget)
LEFT JOIN (SELECT *, {matches('section_names')} AS m FROM {ANNOTATED}) a ON true
GROUP BY b.budget"""

TOP_K_LONGEST_SQL = f"""SELECT * FROM (
  SELECT row_number() OVER (ORDER BY led_tokens DESC, px_tokens DESC, article_id)::INT AS rank, article_id, led_tokens, px_tokens
  FROM {ANNOTATED}) WHERE rank <= 5000"""

BUDGET_FOR_TARGET_COUNT_SQL = f"""WITH m AS (SELECT greatest(led_tokens, px_tokens)::BIGINT AS m FROM {ANNOTATED} WHERE {matches('section_names')}),
r AS (SELECT m, row_number() OVER (ORDER BY m) AS i FROM m)
SELECT (SELECT m FROM r WHERE i = 5000) AS budget, (SELECT count(*) FROM m) AS eligible"""

LENGTH_HISTOGRAM_SQL = f"""WITH v AS (
  SELECT 'led' AS tokenizer, led_tokens::BIGINT AS c FROM {ANNOTATED} UNION ALL SELECT 'px', px_tokens FROM {ANNOTATED}),
b AS (SELECT tokenizer, floor(log2(c))::INT AS bucket FROM v WHERE c >= 1)
SELECT tokenizer, bucket, (2::BIGINT ** bucket)::BIGINT AS lower, (2::BIGINT ** (bucket + 1) - 1)::BIGINT AS upper,
  count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY tokenizer) AS share
FROM b GROUP BY tokenizer, bucket"""

EXCLUDE_KEYS_SQL = "SELECT article_id, origin FROM articles a WHERE NOT EXISTS (SELECT 1 FROM annotation_log l WHERE l.article_id = a.article_id)"

RELEASE = """(SELECT article_id, article_text, abstract_text, labels, section_names, sections,
   CASE origin WHEN 'orig_train.txt' THEN 'train' WHEN 'orig_val.txt' THEN 'validation' WHEN 'orig_test.txt' THEN 'test' END AS split
 FROM articles)"""

READ_RELEASE_SPLITS_SQL = f"SELECT * FROM {RELEASE}"
WRITE_RELEASE_SPLITS_SQL = READ_RELEASE_SPLITS_SQL

CORPUS_COUNTS_SQL = "SELECT split, count(article_id) AS entries, count(DISTINCT article_id) AS distinct_ids FROM section_rows GROUP BY split"

SECTIONS_PER_ARTICLE_SQL = """SELECT split, avg(n) AS avg, stddev_samp(n) AS stddev, min(n)::BIGINT AS min, max(n)::BIGINT AS max FROM (
  SELECT split, article_id, count(*) AS n FROM section_rows WHERE article_id IS NOT NULL GROUP BY split, article_id) GROUP BY split"""


def _stats(value):
    return (f"avg({value}) AS avg, median({value})::DOUBLE AS median, stddev_samp({value}) AS stddev, "
            f"min({value})::BIGINT AS min, max({value})::BIGINT AS max")


TOKEN_LENGTH_STATS_SQL = f"""WITH v AS (
  SELECT origin, 'led' AS tokenizer, {led(body('article_text'))} AS c FROM articles
  UNION ALL SELECT origin, 'px', {px(body('article_text'))} FROM articles)
SELECT origin, tokenizer, {_stats('c')} FROM v GROUP BY origin, tokenizer"""

KEEP_TYPES = """(CASE WHEN split = 'test' THEN section_id IN ('i', 'm', 'r', 'c') ELSE section_id IN ('i', 'm', 'r', 'l', 'c') END)"""

SECTION_TYPE_FILTER_SQL = f"SELECT article_id, split, section_id, section_name, section_text, summary FROM section_rows WHERE coalesce({KEEP_TYPES}, false)"

DANCER_READY_ARTICLES_SQL = f"""WITH a AS (
  SELECT split, article_id, count(*) AS n, count(*) FILTER (WHERE coalesce({KEEP_TYPES}, false)) AS k FROM section_rows GROUP BY split, article_id)
SELECT split, sum(k)::BIGINT AS rows_kept, sum(n - k)::BIGINT AS rows_dropped,
  count(DISTINCT article_id) FILTER (WHERE k > 0) AS articles_kept, count(DISTINCT article_id) FILTER (WHERE k = 0) AS articles_lost
FROM a GROUP BY split"""

SPLIT_TYPE_MIX_SQL = """SELECT split, section_id, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
  count(DISTINCT article_id) AS articles FROM section_rows GROUP BY split, section_id"""

SECTION_TYPE_COVERAGE_SQL = """SELECT article_id, min(split) AS split, list_sort(list_distinct(list(section_id))) AS types,
  list_has_all(list(section_id), ['i', 'm', 'r', 'c']) AS has_core, count(*) AS sections
FROM section_rows GROUP BY article_id"""


def _count_where(arr, pred):
    return f"coalesce(len(list_filter({arr}, lambda s: {pred})), 0)::INT"


ABSTRACT_SENTENCE_STATS_SQL = f"""SELECT article_id,
  {_count_where('abstract_text', 's IS NOT NULL')} AS sentences,
  {_count_where('abstract_text', "s IS NOT NULL AND NOT contains(s, '<S>') AND NOT contains(s, '</S>')")} AS untagged,
  {_count_where('abstract_text', 's IS NOT NULL AND ' + blank(clean_sentence('s')))} AS empty_after_cleaning,
  {_count_where('abstract_text', 's IS NULL')} AS null_elements
FROM articles"""

EMPTY_ABSTRACTS_SQL = f"""SELECT article_id, origin, reason FROM (
  SELECT article_id, origin, CASE WHEN abstract_text IS NULL THEN 'null' WHEN len(abstract_text) = 0 THEN 'empty_list'
    WHEN len(list_filter(abstract_text, lambda s: s IS NOT NULL AND NOT {blank(clean_sentence('s'))})) = 0 THEN 'all_blank' END AS reason
  FROM articles) WHERE reason IS NOT NULL"""


def _any(arr, pred):
    return f"coalesce(len(list_filter({arr}, lambda x: {pred})) > 0, false)"


VALIDATE_ARTICLES_SQL = f"""SELECT article_id, origin, problems, len(problems) = 0 AS valid FROM (
  SELECT article_id, origin, list_filter([
    CASE WHEN {_any('section_names', 'x IS NOT NULL AND ' + blank('x'))} THEN 'blank_heading' END,
    CASE WHEN section_names IS NOT NULL AND sections IS NOT NULL AND len(section_names) <> len(sections) THEN 'count_mismatch' END,
    CASE WHEN NOT {_any('article_text', "x IS NOT NULL AND x <> ''")} THEN 'empty_body' END,
    CASE WHEN NOT {_any('abstract_text', "x IS NOT NULL AND x <> ''")} THEN 'no_abstract' END,
    CASE WHEN section_names IS NULL THEN 'no_headings' END,
    CASE WHEN sections IS NULL THEN 'no_sections' END,
    CASE WHEN {_any('article_text', 'x IS NULL')} OR {_any('abstract_text', 'x IS NULL')} OR {_any('section_names', 'x IS NULL')}
      OR coalesce(len(list_filter(sections, lambda s: s IS NULL OR len(list_filter(s, lambda y: y IS NULL)) > 0)) > 0, false)
      THEN 'null_element' END], lambda c: c IS NOT NULL) AS problems
  FROM articles)"""

SECTION_ALIGNMENT_CHECK_SQL = """SELECT article_id, len(section_names)::INT AS n_names, len(sections)::INT AS n_sections,
  list_sum(list_transform(sections, lambda s: coalesce(len(s), 0)))::INT AS body_sentences, len(article_text)::INT AS article_sentences
FROM articles WHERE section_names IS NULL OR sections IS NULL OR len(section_names) <> len(sections)"""

PLACEHOLDER_DENSITY_SQL = f"""SELECT article_id,
  len(regexp_extract_all({body('article_text')}, '@xmath\\p{{Nd}}+'))::INT AS body_xmath,
  len(regexp_extract_all({body('article_text')}, '@xcite'))::INT AS body_xcite,
  len(regexp_extract_all({body('abstract_text')}, '@xmath\\p{{Nd}}+'))::INT AS abstract_xmath,
  len(regexp_extract_all({body('abstract_text')}, '@xcite'))::INT AS abstract_xcite,
  len(regexp_extract_all({body('article_text')}, '[^\\t-\\r\\x1c-\\x20\\x85\\p{{Z}}]+'))::INT AS body_words
FROM articles"""

DUPLICATE_ARTICLE_IDS_SQL = """SELECT article_id, count(*) AS rows,
  count(DISTINCT (origin, article_text, abstract_text, labels, section_names, sections)) AS distinct_rows,
  list_sort(list_distinct(list(origin))) AS origins,
  count(DISTINCT (origin, article_text, abstract_text, labels, section_names, sections)) = 1 AS identical
FROM articles GROUP BY article_id HAVING count(*) >= 2"""


def _differs(c):
    return f"CASE WHEN count(DISTINCT coalesce(to_json({c})::VARCHAR, '<null>')) >= 2 THEN '{c}' END"


CONFLICTING_DUPLICATES_SQL = f"""SELECT article_id, differing FROM (
  SELECT article_id, list_filter([{', '.join(_differs(c) for c in sorted(['origin', 'article_text', 'abstract_text', 'labels', 'section_names', 'sections']))}],
    lambda c: c IS NOT NULL) AS differing
  FROM articles GROUP BY article_id) WHERE len(differing) > 0"""

ORIGIN_OVERLAP_SQL = """SELECT article_id, list_sort(list_distinct(list(origin))) AS origins, count(*) AS rows
FROM articles GROUP BY article_id HAVING count(DISTINCT origin) >= 2"""

SPLIT_OVERLAP_AUDIT_SQL = f"""WITH r AS (SELECT article_id, list_sort(list_distinct(list(split) FILTER (WHERE split IS NOT NULL))) AS rs FROM {RELEASE} GROUP BY article_id),
s AS (SELECT article_id, list_sort(list_distinct(list(split))) AS ss FROM section_rows GROUP BY article_id),
j AS (SELECT coalesce(r.article_id, s.article_id) AS article_id, coalesce(rs, []::VARCHAR[]) AS release_splits,
        coalesce(ss, []::VARCHAR[]) AS section_splits FROM r FULL OUTER JOIN s ON r.article_id = s.article_id)
SELECT * FROM j WHERE len(release_splits) >= 2 OR len(section_splits) >= 2
  OR (len(release_splits) = 1 AND len(section_splits) = 1 AND release_splits <> section_splits)"""

HEADING_TYPE_COUNTS_SQL = f"""SELECT section_type, count(*) AS headings, count(DISTINCT article_id) AS articles FROM (
  SELECT article_id, {sec_type('h')} AS section_type FROM (SELECT article_id, unnest(section_names) AS h FROM articles))
GROUP BY section_type"""

NORMALIZED = f"""(SELECT article_id, {normalize('h')} AS heading, {sec_type('h')} AS section_type
  FROM (SELECT article_id, unnest(section_names) AS h FROM articles) WHERE h IS NOT NULL)"""

UNMATCHED_HEADINGS_SQL = f"""SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, heading COLLATE "binary")::INT AS rank, heading, count(*) AS occurrences,
    count(DISTINCT article_id) AS articles
  FROM {NORMALIZED} WHERE length(heading) > 0 AND section_type IS NULL GROUP BY heading) WHERE rank <= 50"""

KEYWORD_HIT_COUNTS_SQL = f"""WITH kw(keyword, section_type) AS (VALUES {', '.join(f"('{k}', '{v}')" for k, v in KEYWORDS.items())}),
h AS (SELECT article_id, list_distinct({words('h')}) AS ws FROM (SELECT article_id, unnest(section_names) AS h FROM articles) WHERE h IS NOT NULL),
w AS (SELECT article_id, unnest(ws) AS keyword FROM h)
SELECT kw.keyword, kw.section_type, count(DISTINCT w.article_id) AS articles, count(w.article_id) AS headings
FROM kw LEFT JOIN w ON w.keyword = kw.keyword GROUP BY kw.keyword, kw.section_type"""

COMPRESSION_RATIO_STATS_SQL = f"""WITH r AS (
  SELECT origin, {led(body("list_transform(abstract_text, lambda s: " + clean_sentence('s') + ")"))} / {led(body('article_text'))} AS ratio FROM articles)
SELECT origin, count(*) AS rows, avg(ratio) AS avg_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio FROM r GROUP BY origin"""

ANNOTATION_GAPS_SQL = """WITH ids AS (SELECT DISTINCT article_id FROM articles WHERE origin = 'orig_train.txt'),
l AS (SELECT article_id, count(*) AS runs, count(*) FILTER (WHERE led_tokens IS NOT NULL AND px_tokens IS NOT NULL) AS ok
      FROM annotation_log GROUP BY article_id)
SELECT ids.article_id, CASE WHEN l.article_id IS NULL THEN 'never' ELSE 'failed' END AS reason, coalesce(l.runs, 0) AS runs
FROM ids LEFT JOIN l ON ids.article_id = l.article_id WHERE coalesce(l.ok, 0) = 0"""

ANNOTATION_DRIFT_SQL = """SELECT article_id, count(*) AS runs, min(led_tokens)::BIGINT AS led_min, max(led_tokens)::BIGINT AS led_max,
  min(px_tokens)::BIGINT AS px_min, max(px_tokens)::BIGINT AS px_max,
  CASE WHEN min(led_tokens) <> 0 THEN (max(led_tokens) - min(led_tokens)) / min(led_tokens)::DOUBLE END AS led_spread
FROM annotation_log WHERE led_tokens IS NOT NULL AND px_tokens IS NOT NULL GROUP BY article_id HAVING count(*) >= 2"""


def _profile(rows, summary, text):
    parts = []
    for name, fn in [("LED", led), ("Pegasus-X", px), ("Pegasus", pw)]:
        for field, col in [("Summary", summary), ("Text", text)]:
            parts.append(f"SELECT split, '{name}' AS tokenizer, '{field}' AS field, {fn(flat(col))} AS c FROM {rows}")
    return f"WITH v AS ({' UNION ALL '.join(parts)}) SELECT split, tokenizer, field, {_stats('c')} FROM v GROUP BY split, tokenizer, field"


PROFILE_SPLITS_SQL = _profile(RELEASE, "abstract_text", "article_text")
PROFILE_SECTION_SPLITS_SQL = _profile(f"(SELECT * FROM section_rows WHERE coalesce({KEEP_TYPES}, false))", "summary", "section_text")

APPROX_EXACT_DISTINCT_SQL = """SELECT 'articles' AS source, origin AS grp, count(DISTINCT article_id)::DOUBLE AS estimate FROM articles GROUP BY origin
UNION ALL SELECT 'section_rows', split, count(DISTINCT article_id)::DOUBLE FROM section_rows GROUP BY split"""

#: Query name -> expected-result SQL.
EXPECTED_SQL = {
    "clean_headings": CLEAN_HEADINGS_SQL,
    "section_type_lookup": SECTION_TYPE_LOOKUP_SQL,
    "clean_abstracts": CLEAN_ABSTRACTS_SQL,
    "join_sentences": JOIN_SENTENCES_SQL,
    "flatten_text": FLATTEN_TEXT_SQL,
    "drop_structure": DROP_STRUCTURE_SQL,
    "explode_sections": EXPLODE_SECTIONS_SQL,
    "annotate_corpus": ANNOTATE_CORPUS_SQL,
    "jsonl_roundtrip": ANNOTATE_CORPUS_SQL,
    "token_budget_filter": TOKEN_BUDGET_FILTER_SQL,
    "section_keyword_filter": SECTION_KEYWORD_FILTER_SQL,
    "filter_funnel": FILTER_FUNNEL_SQL,
    "filter_log": FILTER_LOG_SQL,
    "budget_sweep": BUDGET_SWEEP_SQL,
    "top_k_longest": TOP_K_LONGEST_SQL,
    "budget_for_target_count": BUDGET_FOR_TARGET_COUNT_SQL,
    "length_histogram": LENGTH_HISTOGRAM_SQL,
    "exclude_keys": EXCLUDE_KEYS_SQL,
    "read_release_splits": READ_RELEASE_SPLITS_SQL,
    "write_release_splits": WRITE_RELEASE_SPLITS_SQL,
    "corpus_counts": CORPUS_COUNTS_SQL,
    "sections_per_article": SECTIONS_PER_ARTICLE_SQL,
    "section_type_filter": SECTION_TYPE_FILTER_SQL,
    "dancer_ready_articles": DANCER_READY_ARTICLES_SQL,
    "split_type_mix": SPLIT_TYPE_MIX_SQL,
    "section_type_coverage": SECTION_TYPE_COVERAGE_SQL,
    "abstract_sentence_stats": ABSTRACT_SENTENCE_STATS_SQL,
    "empty_abstracts": EMPTY_ABSTRACTS_SQL,
    "validate_articles": VALIDATE_ARTICLES_SQL,
    "section_alignment_check": SECTION_ALIGNMENT_CHECK_SQL,
    "placeholder_density": PLACEHOLDER_DENSITY_SQL,
    "duplicate_article_ids": DUPLICATE_ARTICLE_IDS_SQL,
    "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
    "origin_overlap": ORIGIN_OVERLAP_SQL,
    "split_overlap_audit": SPLIT_OVERLAP_AUDIT_SQL,
    "heading_type_counts": HEADING_TYPE_COUNTS_SQL,
    "unmatched_headings": UNMATCHED_HEADINGS_SQL,
    "keyword_hit_counts": KEYWORD_HIT_COUNTS_SQL,
    "compression_ratio_stats": COMPRESSION_RATIO_STATS_SQL,
    "annotation_gaps": ANNOTATION_GAPS_SQL,
    "annotation_drift": ANNOTATION_DRIFT_SQL,
    "profile_splits": PROFILE_SPLITS_SQL,
    "profile_section_splits": PROFILE_SECTION_SPLITS_SQL,
}


# ---- the article feed --------------------------------------------------------------------------

def _jt(field):
    return f"json_type(jl, '$.{field}')"


def _strings(expr):
    return f"coalesce(list_bool_and(list_transform(json_extract({expr}, '$[*]'), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true)"


def _list_ok(field):
    t = _jt(field)
    return f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'ARRAY' AND {_strings(f"json_extract(jl, '$.{field}')")}))"


_SECTIONS_OK = (f"({_jt('sections')} IS NULL OR {_jt('sections')} = 'NULL' OR ({_jt('sections')} = 'ARRAY' AND "
                "coalesce(list_bool_and(list_transform(json_extract(jl, '$.sections[*]'), lambda e: json_type(e) = 'NULL' "
                f"OR (json_type(e) = 'ARRAY' AND {_strings('e')}))), true)))")


def _string_ok(field):
    return f"({_jt(field)} IS NULL OR {_jt(field)} IN ('VARCHAR', 'NULL'))"


_OTHERS_OK = " AND ".join([_string_ok("labels"), _list_ok("article_text"), _list_ok("abstract_text"),
                           _list_ok("section_names"), _SECTIONS_OK])
_ID_OK = f"coalesce({_jt('article_id')} = 'VARCHAR' AND length({strip_ws("json_extract_string(jl, '$.article_id')")}) > 0, false)"
_ARTICLE_JSON = ('{"article_id": "VARCHAR", "article_text": ["VARCHAR"], "abstract_text": ["VARCHAR"], "labels": "VARCHAR", '
                 '"section_names": ["VARCHAR"], "sections": [["VARCHAR"]]}')

#: Every delivered line with blank, is_object, well-typed and reason flags and typed fields.
PARSED_LINES = f"""(SELECT *, CASE WHEN well_typed THEN from_json(jl, '{_ARTICLE_JSON}') END AS rec FROM (
  SELECT *, NOT blank AND is_object AND {_string_ok('article_id')} AND others_ok AS well_typed,
    CASE WHEN blank THEN NULL WHEN NOT is_object THEN 'not_object' WHEN NOT id_ok THEN 'bad_id' WHEN NOT others_ok THEN 'bad_type' END AS reason
  FROM (SELECT *, CASE WHEN is_object THEN {_ID_OK} ELSE false END AS id_ok,
          CASE WHEN is_object THEN {_OTHERS_OK} ELSE false END AS others_ok
        FROM (SELECT *, {blank('line')} AS blank, coalesce(json_type(jl) = 'OBJECT' AND json_valid(line), false) AS is_object
              FROM (SELECT *, CASE WHEN json_valid(line) THEN line ELSE '[]' END AS jl FROM SOURCE)))))"""

UNIQUE_LINES = "(SELECT DISTINCT ON (source_file, line_no) * FROM deliveries)"
_PARSED_UNIQUE = PARSED_LINES.replace("SOURCE", UNIQUE_LINES)

SCAN_ARTICLE_LINES_SQL = f"""SELECT source_file, line_no, rec.article_id, rec.article_text, rec.abstract_text, rec.labels,
  rec.section_names, rec.sections, CASE WHEN NOT well_typed THEN line END AS corrupt_record
FROM {PARSED_LINES.replace('SOURCE', 'deliveries')} WHERE NOT blank"""

MALFORMED_LINE_REPORT_SQL = f"SELECT source_file, line_no, reason, line FROM {_PARSED_UNIQUE} WHERE reason IS NOT NULL"

VALID_RECORDS = f"""(SELECT {strip_ws('rec.article_id')} AS article_id, rec.article_text, rec.abstract_text, rec.labels,
  rec.section_names, rec.sections, source_file, line_no, sent_at, received_at, line
FROM {_PARSED_UNIQUE} WHERE NOT blank AND reason IS NULL)"""

INGEST_DELIVERIES_SQL = f"""SELECT article_id, article_text, abstract_text, labels, section_names, sections, source_file, line_no,
  sent_at, received_at FROM {VALID_RECORDS}"""

WINNERS = f"""(SELECT * FROM {VALID_RECORDS}
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY sent_at DESC, received_at DESC, source_file DESC, line_no DESC) = 1)"""

UPSERT_CORPUS_SQL = f"""SELECT article_id, origin, article_text, abstract_text, labels, section_names, sections FROM articles
WHERE article_id NOT IN (SELECT article_id FROM {VALID_RECORDS})
UNION ALL SELECT article_id, source_file AS origin, article_text, abstract_text, labels, section_names, sections FROM {WINNERS}"""

DELIVERY_FILE_STATS_SQL = f"""SELECT source_file, count(*) AS n_lines,
  count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS n_valid, count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
  count(*) FILTER (WHERE blank) AS n_blank,
  count(DISTINCT CASE WHEN NOT blank AND reason IS NULL THEN {strip_ws('rec.article_id')} END) AS n_articles,
  count(*) FILTER (WHERE received_at > sent_at + INTERVAL 24 HOUR) AS n_late,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM {_PARSED_UNIQUE} GROUP BY source_file"""

LATEST_DELIVERY_PER_ARTICLE_SQL = f"""SELECT w.article_id, w.source_file, w.line_no, w.sent_at, c.n_deliveries, c.n_versions
FROM {WINNERS} w JOIN (SELECT article_id, count(*) AS n_deliveries, count(DISTINCT line) AS n_versions FROM {VALID_RECORDS} GROUP BY article_id) c
  ON w.article_id = c.article_id"""

STREAM_DELIVERY_COUNTS_SQL = f"""SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start,
  timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) + INTERVAL 1 HOUR AS window_end,
  count(*) AS lines, count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason IS NOT NULL) AS invalid, count(*) FILTER (WHERE blank) AS blank
FROM {_PARSED_UNIQUE} GROUP BY 1, 2"""

STREAM_DAILY_SENT_COUNTS_SQL = f"""SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS records, count(DISTINCT article_id) AS articles,
  count(*) FILTER (WHERE received_at > sent_at + INTERVAL 24 HOUR) AS late
FROM {VALID_RECORDS} GROUP BY 1"""

STREAM_DEDUP_DELIVERIES_SQL = f"""SELECT source_file, line_no, article_id, received_at, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY line) AS copies,
    row_number() OVER (PARTITION BY line ORDER BY received_at, source_file, line_no) AS i FROM {VALID_RECORDS}) WHERE i = 1"""

STREAM_FUNNEL_SQL = f"""SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS records,
  count(*) FILTER (WHERE led <= 16384 AND px <= 16384) AS within_budget,
  count(*) FILTER (WHERE led <= 16384 AND px <= 16384 AND {matches('section_names')}) AS with_heading
FROM (SELECT received_at, section_names, {led(body('article_text'))} AS led, {px(body('article_text'))} AS px FROM {VALID_RECORDS})
GROUP BY 1"""

STREAM_ANNOTATE_SQL = f"""SELECT source_file, line_no, article_id,
  list_transform(section_names, lambda h: {clean_h('h')}) AS section_names,
  {led(body('article_text'))}::INT AS led_tokens, {px(body('article_text'))}::INT AS px_tokens FROM {VALID_RECORDS}"""

#: All of a release but the split of new ids, which is a seeded random choice (DuckDB).
NEXT_RELEASE_KEPT_SPLITS_SQL = f"""WITH r AS (SELECT article_id, ['train', 'validation', 'test'][min(
    CASE origin WHEN 'orig_train.txt' THEN 1 WHEN 'orig_val.txt' THEN 2 WHEN 'orig_test.txt' THEN 3 END)] AS released_split
  FROM articles GROUP BY article_id)
SELECT u.* EXCLUDE (origin), r.released_split FROM ({UPSERT_CORPUS_SQL}) u LEFT JOIN r USING (article_id)"""

#: The annotated corpus after deliveries, with logged counts where no newer text came in (DuckDB).
REFRESH_ANNOTATED_CORPUS_SQL = f"""WITH l AS (
  SELECT a.* FROM annotation_log a LEFT JOIN {WINNERS} w USING (article_id)
  WHERE led_tokens IS NOT NULL AND px_tokens IS NOT NULL AND (w.received_at IS NULL OR annotated_at >= w.received_at)
  QUALIFY row_number() OVER (PARTITION BY a.article_id ORDER BY annotated_at DESC, run_id DESC) = 1),
c AS (SELECT {ANNOTATED_COLUMNS} FROM ({UPSERT_CORPUS_SQL}))
SELECT c.* EXCLUDE (led_tokens, px_tokens), coalesce(l.led_tokens, c.led_tokens)::INT AS led_tokens,
  coalesce(l.px_tokens, c.px_tokens)::INT AS px_tokens, l.article_id IS NOT NULL AS reused
FROM c LEFT JOIN l USING (article_id)"""

#: Delivered articles that stages 1 to 4 select, without their split, which is a seeded random choice.
PREPARED_DELIVERIES_SQL = f"""WITH a AS (SELECT {ANNOTATED_COLUMNS}, line FROM {WINNERS})
SELECT article_id, {body('article_text')} AS article_text,
  {body(f"list_transform(abstract_text, lambda s: {clean_sentence('s')})")} AS abstract_text,
  CASE WHEN json_type(line, '$.doi') = 'VARCHAR' THEN json_extract_string(line, '$.doi') END AS doi,
  CASE WHEN json_type(line, '$.version') IN ('BIGINT', 'UBIGINT') THEN json_extract(line, '$.version')::BIGINT END AS version
FROM a WHERE led_tokens <= 16384 AND px_tokens <= 16384 AND {matches('section_names')}
ORDER BY led_tokens DESC, px_tokens DESC, article_id LIMIT 5000"""


def _selected(name, keywords):
    listed = ", ".join(f"'{w}'" for w in keywords)
    return (f"SELECT '{name}' AS dictionary, article_id, row_number() OVER (ORDER BY led_tokens DESC, px_tokens DESC, article_id) AS i "
            f"FROM a WHERE {matches('section_names', listed)}")


SELECTION_BY_SECTION_TYPE_SQL = f"""WITH a AS (SELECT * FROM {ANNOTATED} WHERE led_tokens <= 16384 AND px_tokens <= 16384),
s AS ({' UNION ALL '.join(_selected(n, k) for n, k in TYPE_DICTIONARIES.items())}),
d AS (SELECT DISTINCT article_id FROM s WHERE dictionary = 'default' AND i <= 5000)
SELECT n.dictionary, count(i) AS matching, count(i) FILTER (WHERE i <= 5000) AS selected,
  count(DISTINCT s.article_id) FILTER (WHERE i <= 5000) AS articles,
  count(DISTINCT s.article_id) FILTER (WHERE i <= 5000 AND s.article_id IN (SELECT article_id FROM d)) AS also_default
FROM (VALUES {', '.join(f"('{n}')" for n in TYPE_DICTIONARIES)}) n(dictionary) LEFT JOIN s USING (dictionary) GROUP BY 1"""

STREAM_CORPUS_COMPOSITION_SQL = f"""SELECT origin, count(*) AS n_rows, count(DISTINCT article_id) AS n_articles,
  count(*) FILTER (WHERE led_tokens <= 16384 AND px_tokens <= 16384) AS n_within_budget,
  count(*) FILTER (WHERE led_tokens <= 16384 AND px_tokens <= 16384 AND {matches('section_names')}) AS n_with_heading
FROM (SELECT origin, {ANNOTATED_COLUMNS} FROM ({UPSERT_CORPUS_SQL})) GROUP BY origin"""

EXPECTED_SQL.update({
    "stream_corpus_composition": STREAM_CORPUS_COMPOSITION_SQL,
    "refresh_annotated_corpus": REFRESH_ANNOTATED_CORPUS_SQL,
    "selection_by_section_type": SELECTION_BY_SECTION_TYPE_SQL,
    "scan_article_lines": SCAN_ARTICLE_LINES_SQL,
    "malformed_line_report": MALFORMED_LINE_REPORT_SQL,
    "ingest_deliveries": INGEST_DELIVERIES_SQL,
    "stream_ingest_deliveries": INGEST_DELIVERIES_SQL,
    "upsert_corpus": UPSERT_CORPUS_SQL,
    "stream_upsert_corpus": UPSERT_CORPUS_SQL,
    "delivery_file_stats": DELIVERY_FILE_STATS_SQL,
    "latest_delivery_per_article": LATEST_DELIVERY_PER_ARTICLE_SQL,
    "stream_delivery_counts": STREAM_DELIVERY_COUNTS_SQL,
    "stream_daily_sent_counts": STREAM_DAILY_SENT_COUNTS_SQL,
    "stream_dedup_deliveries": STREAM_DEDUP_DELIVERIES_SQL,
    "stream_funnel": STREAM_FUNNEL_SQL,
    "stream_annotate": STREAM_ANNOTATE_SQL,
})
