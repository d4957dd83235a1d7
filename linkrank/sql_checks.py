"""Independent SQL statements of what the catalog jobs compute, for DuckDB.

Each statement reads the views `wiki_dump`, `page_edits` and `rank_state`
(the tables of a data folder) and returns the columns of the catalog job of
the same name. They are a second, plain-SQL statement of the same rules, used
to test the Spark jobs: iterations are unrolled round by round, and Java's
regular-expression dot (any character but line feed, carriage return, U+0085,
U+2028 and U+2029) is spelled out as a character class, since DuckDB's regex
engine would match those characters.

Jobs whose result is an estimate (vertex_count_approx, in_degree_percentiles)
or whose rows depend on where files are written have no statement here.
"""

from __future__ import annotations

# Java's "." as an explicit class, and the three dump patterns built from it.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
TITLE_RE = rf"<title>({_DOT}*)</title>"
BODY_RE = rf"<text({_DOT}*?)</text>"
LINK_RE = rf"\[\[({_DOT}*?)\]\]"
SELF_CLOSING_RE = r"<text[^>]*/>"

# The characters trimmed from titles and targets: code points 0 to 32.
_TRIM = " || ".join(f"chr({code})" for code in range(33))


def _trim(expr: str) -> str:
    return f"trim({expr}, {_TRIM})"


def _extraction(source: str) -> str:
    """CTEs from dump lines in `source` (a relation with `value`) to resolved links."""
    return f"""
titled AS (
  SELECT value, regexp_extract(value, '{TITLE_RE}', 1) AS raw_title
  FROM {source} WHERE regexp_matches(value, '{TITLE_RE}')
),
page_lines AS (SELECT {_trim('raw_title')} AS title, raw_title, value FROM titled),
bodies AS (
  SELECT title, raw_title, regexp_extract(value, '{BODY_RE}', 1) AS body FROM page_lines
),
mention_lists AS (
  SELECT title AS src, raw_title, regexp_extract_all(body, '{LINK_RE}', 1) AS ms FROM bodies
),
mentions AS (
  SELECT src, raw_title, CAST(generate_subscripts(ms, 1) - 1 AS INTEGER) AS pos, unnest(ms) AS mention
  FROM mention_lists
),
cut AS (
  SELECT src, raw_title, pos, mention,
         regexp_replace(regexp_replace(mention, '(?s)^(.*)\\[\\[.*$', '\\1'), '(?s)^(.*)\\|.*$', '\\1') AS raw_dst
  FROM mentions
),
links AS (SELECT src, raw_title, pos, mention, raw_dst, {_trim('raw_dst')} AS dst FROM cut),
pages AS (SELECT DISTINCT title FROM page_lines),
n_pages AS (SELECT count(*) AS n FROM pages)"""


_EDGE_RULES = {
    "default": "SELECT src, dst, min(pos) AS pos FROM links WHERE dst <> src GROUP BY src, dst",
    "raw": f"""SELECT src, {_trim('raw_dst')} AS dst, min(pos) AS pos
      FROM links WHERE raw_dst <> raw_title GROUP BY src, raw_dst""",
    "mixed": """SELECT src, dst, pos FROM (
        SELECT src, pos, raw_dst, dst, min(pos) OVER (PARTITION BY src, dst) AS first_pos
        FROM (SELECT DISTINCT src, pos, raw_dst, dst FROM links))
      WHERE raw_dst <> dst OR (dst <> src AND pos = first_pos)""",
}


def _graph(source: str = "wiki_dump", rule: str = "default") -> str:
    return f"""{_extraction(source)},
edges AS ({_EDGE_RULES[rule]}),
vertex_rows AS (
  SELECT title, true AS is_page, 0 AS i, 0 AS o FROM pages
  UNION ALL SELECT dst, false, 1, 0 FROM edges
  UNION ALL SELECT src, false, 0, 1 FROM edges
),
degrees AS (
  SELECT title, bool_or(is_page) AS is_page, CAST(sum(i) AS BIGINT) AS in_degree,
         CAST(sum(o) AS BIGINT) AS out_degree
  FROM vertex_rows GROUP BY title
),
adjacency AS (
  SELECT p.title, coalesce(a.outlinks, CAST([] AS VARCHAR[])) AS outlinks,
         CAST(len(coalesce(a.outlinks, CAST([] AS VARCHAR[]))) AS BIGINT) AS n_outlinks
  FROM pages p LEFT JOIN (
    SELECT src, list(dst ORDER BY pos, dst) AS outlinks FROM edges GROUP BY src
  ) a ON a.src = p.title
)"""


def _rounds(alpha: float, last: int, edges: str = "edges", keep: str = "pages",
            start: str | None = None, n: str = "(SELECT n FROM n_pages)", prefix: str = "r",
            first: int = 1) -> str:
    """CTEs {prefix}0..{prefix}last of the random-surfer rounds over (src, dst) edges."""
    a = f"CAST({alpha!r} AS DOUBLE)"
    parts = [
        f"{prefix}_deg AS (SELECT src, count(*) AS deg FROM {edges} GROUP BY src)",
        f"{prefix}_ew AS (SELECT e.src, e.dst, d.deg FROM {edges} e JOIN {prefix}_deg d ON d.src = e.src)",
    ]
    init = start or f"SELECT title, 1.0 / {n} AS rank FROM {keep}"
    parts.append(f"{prefix}{first - 1} AS MATERIALIZED ({init})")
    for k in range(first, last + 1):
        parts.append(
            f"""{prefix}{k} AS MATERIALIZED (
  SELECT title, {a} / {n} + (1 - {a}) * sum(share) AS rank FROM (
    SELECT w.dst AS title, p.rank / w.deg AS share FROM {prefix}_ew w JOIN {prefix}{k - 1} p ON p.title = w.src
    UNION ALL SELECT title, 0.0 FROM {keep}
  ) GROUP BY title)"""
        )
    return ",\n".join(parts)


def _moved(old: str, new: str, tol: float = 0.5) -> str:
    return f"CASE WHEN {old} = 0 THEN {new} <> 0 ELSE 100 * abs({old} - {new}) / {old} > {tol!r} END"


def _ranked(ranks: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS BIGINT) AS position,
       title, rank FROM {ranks}"""


def _fixed(alpha: float = 0.15, rounds: int = 10, rule: str = "default", source: str = "wiki_dump") -> str:
    return f"{_graph(source, rule)},\n{_rounds(alpha, rounds)}"


# Extraction

DUMP_SCAN = "SELECT value FROM wiki_dump"

PAGE_FILTER = f"SELECT value FROM wiki_dump WHERE regexp_matches(value, '{TITLE_RE}')"

PAGE_TITLES = f"WITH {_extraction('wiki_dump')}\nSELECT title, raw_title FROM page_lines"

PAGE_BODIES = f"WITH {_extraction('wiki_dump')}\nSELECT title, raw_title, body FROM bodies"

LINK_MENTIONS = f"WITH {_extraction('wiki_dump')}\nSELECT src, raw_title, pos, mention FROM mentions"

LINK_TARGETS = f"WITH {_extraction('wiki_dump')}\nSELECT src, raw_title, pos, mention, raw_dst, dst FROM links"

LINK_DROP_SELF = (
    f"WITH {_extraction('wiki_dump')}\n"
    "SELECT src, raw_title, pos, mention, raw_dst, dst FROM links WHERE dst <> src"
)

LINK_EDGES = f"WITH {_graph()}\nSELECT src, dst, pos FROM edges"
LINK_EDGES_RAW = f"WITH {_graph(rule='raw')}\nSELECT src, dst, pos FROM edges"
LINK_EDGES_MIXED = f"WITH {_graph(rule='mixed')}\nSELECT src, dst, pos FROM edges"

DUMP_QUARANTINE = f"""SELECT value, reason FROM (
  SELECT value, CASE
    WHEN {_trim('value')} = '' THEN 'blank'
    WHEN NOT regexp_matches(value, '{TITLE_RE}') THEN 'no_title'
    WHEN contains(value, '<text') AND NOT regexp_matches(value, '{BODY_RE}')
         AND NOT regexp_matches(value, '{SELF_CLOSING_RE}') THEN 'unclosed_text'
  END AS reason FROM wiki_dump) WHERE reason IS NOT NULL"""

# Graph views

PAGE_COUNT = f"WITH {_extraction('wiki_dump')}\nSELECT CAST(n AS BIGINT) AS n_pages FROM n_pages"
ADJACENCY = f"WITH {_graph()}\nSELECT title, outlinks, n_outlinks FROM adjacency"
OUT_DEGREE = f"WITH {_graph()}\nSELECT title, out_degree FROM degrees WHERE is_page"
VERTICES = f"WITH {_graph()}\nSELECT title, is_page FROM degrees"
VERTEX_COUNT = f"WITH {_graph()}\nSELECT CAST(count(*) AS BIGINT) AS n_vertices FROM degrees"
IN_DEGREE = f"WITH {_graph()}\nSELECT title, is_page, in_degree FROM degrees"
GHOST_TITLES = f"WITH {_graph()}\nSELECT title, in_degree FROM degrees WHERE NOT is_page"
DANGLING_PAGES = f"WITH {_graph()}\nSELECT title FROM degrees WHERE is_page AND out_degree = 0"
ORPHAN_PAGES = f"WITH {_graph()}\nSELECT title FROM degrees WHERE is_page AND in_degree = 0"
GRAPH_SUMMARY = f"""WITH {_graph()}
SELECT CAST(count(*) FILTER (WHERE is_page) AS BIGINT) AS n_pages,
       CAST(count(*) AS BIGINT) AS n_vertices,
       CAST(count(*) FILTER (WHERE NOT is_page) AS BIGINT) AS n_ghosts,
       CAST(coalesce(sum(out_degree), 0) AS BIGINT) AS n_edges,
       CAST(count(*) FILTER (WHERE is_page AND out_degree = 0) AS BIGINT) AS n_dangling_pages,
       CAST(count(*) FILTER (WHERE is_page AND in_degree = 0) AS BIGINT) AS n_orphan_pages,
       CAST(coalesce(max(out_degree), 0) AS BIGINT) AS max_out_degree,
       CAST(coalesce(max(in_degree), 0) AS BIGINT) AS max_in_degree
FROM degrees"""
DUPLICATE_TITLES = f"""WITH {_extraction('wiki_dump')}
SELECT title, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct_lines
FROM page_lines GROUP BY title HAVING count(*) >= 2"""
GRAPH_STORE = f"WITH {_graph()}\nSELECT title, outlinks, CAST(NULL AS DOUBLE) AS rank FROM adjacency"

# One round, stage by stage (round 0 to round 1, alpha 0.15)

RANK_INIT = f"WITH {_extraction('wiki_dump')}\nSELECT title, 1.0 / (SELECT n FROM n_pages) AS rank FROM pages"
RANK_CONTRIBUTIONS = f"""WITH {_fixed(rounds=0)}
SELECT w.src, w.dst, p.rank / w.deg AS share FROM r_ew w JOIN r0 p ON p.title = w.src"""
KEEP_UNLINKED = f"""WITH {_fixed(rounds=0)}
SELECT w.dst AS title, p.rank / w.deg AS share FROM r_ew w JOIN r0 p ON p.title = w.src
UNION ALL SELECT title, 0.0 FROM pages"""
RANK_INFLOW = f"""WITH {_fixed(rounds=0)}
SELECT title, sum(share) AS inflow FROM (
  SELECT w.dst AS title, p.rank / w.deg AS share FROM r_ew w JOIN r0 p ON p.title = w.src
  UNION ALL SELECT title, 0.0 FROM pages) GROUP BY title"""
RANK_STEP = f"WITH {_fixed(rounds=1)}\nSELECT title, rank FROM r1"
NODE_STATE = f"""WITH {_fixed(rounds=1)}
SELECT r.title, coalesce(a.outlinks, CAST([] AS VARCHAR[])) AS outlinks, r.rank
FROM r1 r LEFT JOIN adjacency a ON a.title = r.title"""
RANK_MOVEMENT = f"""WITH {_fixed(rounds=1)}
SELECT CAST(count(*) FILTER (WHERE {_moved('o.rank', 'w.rank')}) AS BIGINT) AS n_moved,
       CAST(count(*) AS BIGINT) AS n_compared
FROM r0 o JOIN r1 w ON w.title = o.title"""

# Ranking

PAGERANK_FIXED = f"WITH {_fixed()}\nSELECT title, rank FROM r10"
PAGERANK_RAW_LINKS = f"WITH {_fixed(rule='raw')}\nSELECT title, rank FROM r10"
PAGERANK_MIXED_LINKS = f"WITH {_fixed(rule='mixed')}\nSELECT title, rank FROM r10"
RANKING = f"WITH {_fixed()}\n{_ranked('r10')}"
RANKING_TOP_K = f"WITH {_fixed()}\nSELECT * FROM ({_ranked('r10')}) WHERE position <= 100"
DUMP_TO_RANKING = RANKING
RANKING_EXPORT_TSV = f"WITH {_fixed()}\nSELECT position AS line_no, title, rank FROM ({_ranked('r10')})"
RANKING_EXPORT_TUPLE = RANKING_EXPORT_TSV


def _settled(alpha: float, tol: float = 0.5, cap: int = 10) -> str:
    moved_rows = " UNION ALL ".join(
        f"SELECT {k} AS k, count(*) FILTER (WHERE {_moved('o.rank', 'w.rank', tol)}) AS m "
        f"FROM r{k - 1} o JOIN r{k} w ON w.title = o.title"
        for k in range(1, cap + 1)
    )
    all_rounds = " UNION ALL ".join(f"SELECT {k} AS k, title, rank FROM r{k}" for k in range(1, cap + 1))
    return f"""WITH {_fixed(alpha, cap)},
moves AS ({moved_rows}),
stop AS (SELECT coalesce(min(k) FILTER (WHERE m = 0), {cap}) AS k FROM moves),
final AS (
  SELECT a.title, a.rank, CAST(s.k AS INTEGER) AS rounds,
         (SELECT m FROM moves WHERE moves.k = s.k) = 0 AS converged
  FROM ({all_rounds}) a JOIN stop s ON a.k = s.k
)"""


PAGERANK_CONVERGED = f"{_settled(0.5)}\nSELECT title, rank, rounds, converged FROM final"
DUMP_TO_RANKING_CONVERGED = f"""{_settled(0.5)}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS BIGINT) AS position,
       title, rank, rounds, converged FROM final"""

RANK_TRACE = f"""WITH {_fixed()}
{" UNION ALL ".join(
    f'''SELECT CAST({k} AS INTEGER) AS round, CAST(count(*) AS BIGINT) AS n_vertices, sum(w.rank) AS rank_sum,
       min(w.rank) AS min_rank, max(w.rank) AS max_rank,
       CAST(count(*) FILTER (WHERE o.rank IS NOT NULL AND {_moved('o.rank', 'w.rank')}) AS BIGINT) AS n_moved
FROM r{k} w LEFT JOIN r{k - 1} o ON o.title = w.title'''
    for k in range(1, 11)
)}"""

RANK_SNAPSHOTS = f"""WITH {_fixed()}
SELECT title, outlinks, CAST(NULL AS DOUBLE) AS rank, 0 AS iteration FROM adjacency
{" ".join(
    f'''UNION ALL SELECT r.title, coalesce(a.outlinks, CAST([] AS VARCHAR[])), r.rank, {k}
FROM r{k} r LEFT JOIN adjacency a ON a.title = r.title'''
    for k in range(1, 11)
)}"""


def _sweep() -> str:
    alphas = (0.15, 0.5, 0.85)
    ctes = [_graph()]
    for i, a in enumerate(alphas):
        ctes.append(_rounds(a, 10, prefix=f"s{i}_"))
    picks = " UNION ALL ".join(
        f"SELECT CAST({a!r} AS DOUBLE) AS alpha, title, rank FROM s{i}_10" for i, a in enumerate(alphas)
    )
    return "WITH " + ",\n".join(ctes) + f"\n{picks}"


PAGERANK_ALPHA_SWEEP = _sweep()


def _variants() -> str:
    ctes = [_extraction("wiki_dump")]
    for rule in ("default", "raw", "mixed"):
        ctes.append(f"edges_{rule} AS ({_EDGE_RULES[rule]})")
        ctes.append(_rounds(0.15, 10, edges=f"edges_{rule}", prefix=f"{rule}_"))
    return "WITH " + ",\n".join(ctes) + """
SELECT title, max(d) AS rank_default, max(r) AS rank_raw, max(m) AS rank_mixed FROM (
  SELECT title, rank AS d, CAST(NULL AS DOUBLE) AS r, CAST(NULL AS DOUBLE) AS m FROM default_10
  UNION ALL SELECT title, NULL, rank, NULL FROM raw_10
  UNION ALL SELECT title, NULL, NULL, rank FROM mixed_10
) GROUP BY title"""


VARIANT_RANK_COMPARISON = _variants()

RANK_RULE_DIVERGENCE_TOP = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY spread DESC, title) AS BIGINT) AS position,
         title, rank_default, rank_raw, rank_mixed, spread
  FROM (
    SELECT title, rank_default, rank_raw, rank_mixed,
           greatest(coalesce(rank_default, 0), coalesce(rank_raw, 0), coalesce(rank_mixed, 0))
           - least(coalesce(rank_default, 0), coalesce(rank_raw, 0), coalesce(rank_mixed, 0)) AS spread
    FROM ({VARIANT_RANK_COMPARISON})))
WHERE position <= 100"""

# The edit feed

_WINNERS = """winners AS (
  SELECT title, edit_id, edited_at, value FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM page_edits) WHERE rn = 1
)"""

EDITS_DEDUP = """SELECT edit_id, title, edited_at, received_at, value
FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS rn FROM page_edits) WHERE rn = 1"""
EDITS_STREAM_DEDUP = EDITS_DEDUP

EDITS_DELIVERY_LAG = f"""SELECT CAST(edited_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_edits,
       CAST(count(*) FILTER (WHERE lag > 3600.0) AS BIGINT) AS n_late,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM (SELECT edited_at, (epoch_us(received_at) - epoch_us(edited_at)) / 1000000.0 AS lag
      FROM ({EDITS_DEDUP}))
GROUP BY CAST(edited_at AS DATE)"""
EDITS_CURRENT_PAGES = f"WITH {_WINNERS}\nSELECT title, edit_id, edited_at, value FROM winners WHERE value IS NOT NULL"
EDITS_STREAM_CURRENT_PAGES = EDITS_CURRENT_PAGES

_MERGED = f"""{_WINNERS},
merged AS (
  SELECT value FROM wiki_dump
  WHERE NOT regexp_matches(value, '{TITLE_RE}')
     OR {_trim(f"regexp_extract(value, '{TITLE_RE}', 1)")} NOT IN (SELECT title FROM winners)
  UNION ALL SELECT value FROM winners WHERE value IS NOT NULL
)"""
DUMP_APPLY_EDITS = f"WITH {_MERGED}\nSELECT value FROM merged"
REFRESHED_RANKING = f"WITH {_MERGED},\n{_graph('merged')},\n{_rounds(0.15, 10)}\n{_ranked('r10')}"
DUMP_STREAM_GRAPH = ADJACENCY

RANKING_EDIT_IMPACT = f"""SELECT coalesce(b.title, a.title) AS title,
       b.rank AS rank_before, a.rank AS rank_after,
       b.position AS position_before, a.position AS position_after,
       CAST(b.position - a.position AS BIGINT) AS position_change
FROM (WITH {_fixed()}
      {_ranked('r10')}) b
FULL OUTER JOIN (WITH {_MERGED},
      {_graph('merged')},
      {_rounds(0.15, 10)}
      {_ranked('r10')}) a
ON a.title = b.title"""

# Stored state

_STATE = """st AS (SELECT DISTINCT ON (iteration, title) title, outlinks, rank, iteration FROM rank_state),
st_n AS (SELECT count(DISTINCT title) FILTER (WHERE iteration = 0) AS n, max(iteration) AS r FROM st),
st_last AS (
  SELECT title, outlinks, coalesce(rank, 1.0 / (SELECT n FROM st_n)) AS rank FROM st
  WHERE iteration = (SELECT r FROM st_n)
),
st_edges AS (SELECT title AS src, unnest(outlinks) AS dst FROM st_last)"""

STATE_RANKING = f"WITH {_STATE}\n{_ranked('st_last')}"

STATE_MOVEMENT = f"""WITH {_STATE},
its AS (SELECT DISTINCT iteration FROM st),
wanted AS (SELECT i.iteration FROM its i JOIN its p ON p.iteration = i.iteration - 1 WHERE i.iteration >= 1),
pairs AS (
  SELECT w.iteration, o.rank AS old, w.rank AS new FROM st w
  JOIN st o ON o.title = w.title AND o.iteration = w.iteration - 1
  WHERE w.rank IS NOT NULL AND o.rank IS NOT NULL
)
SELECT CAST(x.iteration AS INTEGER) AS iteration,
       CAST(count(p.iteration) AS BIGINT) AS n_compared,
       CAST(count(*) FILTER (WHERE p.iteration IS NOT NULL AND {_moved('p.old', 'p.new')}) AS BIGINT) AS n_moved
FROM wanted x LEFT JOIN pairs p ON p.iteration = x.iteration GROUP BY x.iteration"""

STATE_PAGERANK_FIXED = f"""WITH {_STATE},
g_pages AS (SELECT DISTINCT title FROM st WHERE iteration = 0),
g_edges AS (SELECT title AS src, unnest(outlinks) AS dst FROM st WHERE iteration = 0),
{_rounds(0.15, 10, edges='g_edges', keep='g_pages', n='(SELECT n FROM st_n)')}
SELECT title, rank FROM r10"""


def _resumed(rounds: int) -> str:
    """Rounds r+1..r+rounds after the stored round r, as CTEs q1..q{rounds}."""
    return _rounds(
        0.15, rounds, edges="st_edges", keep="st_last",
        start="SELECT title, rank FROM st_last", n="(SELECT n FROM st_n)", prefix="q",
    )


RANK_RESUME = f"""WITH {_STATE},
{_resumed(1)}
SELECT title, rank, CAST((SELECT r FROM st_n) + 1 AS INTEGER) AS iteration FROM q1"""


def _resume_settled(cap: int = 10) -> str:
    moved_rows = " UNION ALL ".join(
        f"SELECT {k} AS j, count(*) FILTER (WHERE {_moved('o.rank', 'w.rank')}) AS m "
        f"FROM q{k - 1} o JOIN q{k} w ON w.title = o.title"
        for k in range(1, cap + 1)
    )
    all_rounds = " UNION ALL ".join(f"SELECT {k} AS j, title, rank FROM q{k}" for k in range(0, cap + 1))
    return f"""WITH {_STATE},
{_resumed(cap)},
moves AS ({moved_rows}),
allowed AS (SELECT greatest({cap} - (SELECT r FROM st_n), 0) AS most),
stop AS (
  SELECT coalesce(min(j) FILTER (WHERE m = 0 AND j <= (SELECT most FROM allowed)),
                  (SELECT most FROM allowed)) AS j
  FROM moves
)
SELECT a.title, a.rank, CAST((SELECT r FROM st_n) + s.j AS INTEGER) AS iteration,
       coalesce((SELECT m FROM moves WHERE moves.j = s.j) = 0, false) AS converged
FROM ({all_rounds}) a JOIN stop s ON a.j = s.j"""


RANK_RESUME_CONVERGED = _resume_settled()

STATE_QUARANTINE = """WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY iteration, title) AS copy_no,
         first(outlinks) OVER (PARTITION BY title ORDER BY iteration
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_list
  FROM rank_state
),
present AS (SELECT DISTINCT iteration, title FROM rank_state),
broken AS (
  SELECT DISTINCT s.iteration, s.title FROM rank_state s, unnest(s.outlinks) AS u(entry)
  WHERE s.iteration >= 1
    AND NOT EXISTS (SELECT 1 FROM present p WHERE p.iteration = s.iteration AND p.title = u.entry)
)
SELECT title, iteration, reason FROM (
  SELECT n.title, CAST(n.iteration AS INTEGER) AS iteration, CASE
    WHEN n.copy_no > 1 THEN 'repeat'
    WHEN n.rank IS NULL AND n.iteration >= 1 THEN 'unset_rank'
    WHEN n.rank IS NOT NULL AND (isnan(n.rank) OR isinf(n.rank) OR n.rank <= 0) THEN 'bad_rank'
    WHEN b.title IS NOT NULL THEN 'missing_target'
    WHEN n.outlinks <> n.first_list THEN 'outlinks_changed'
  END AS reason
  FROM numbered n LEFT JOIN broken b ON b.iteration = n.iteration AND b.title = n.title
) WHERE reason IS NOT NULL"""


def sql_statements() -> dict[str, str]:
    """Statement per job name."""
    return {
        "dump_scan": DUMP_SCAN,
        "page_filter": PAGE_FILTER,
        "page_titles": PAGE_TITLES,
        "page_bodies": PAGE_BODIES,
        "link_mentions": LINK_MENTIONS,
        "link_targets": LINK_TARGETS,
        "link_drop_self": LINK_DROP_SELF,
        "link_edges": LINK_EDGES,
        "link_edges_raw": LINK_EDGES_RAW,
        "link_edges_mixed": LINK_EDGES_MIXED,
        "dump_quarantine": DUMP_QUARANTINE,
        "page_count": PAGE_COUNT,
        "adjacency": ADJACENCY,
        "out_degree": OUT_DEGREE,
        "vertices": VERTICES,
        "vertex_count": VERTEX_COUNT,
        "in_degree": IN_DEGREE,
        "ghost_titles": GHOST_TITLES,
        "dangling_pages": DANGLING_PAGES,
        "orphan_pages": ORPHAN_PAGES,
        "graph_summary": GRAPH_SUMMARY,
        "duplicate_titles": DUPLICATE_TITLES,
        "graph_store": GRAPH_STORE,
        "rank_init": RANK_INIT,
        "rank_contributions": RANK_CONTRIBUTIONS,
        "keep_unlinked": KEEP_UNLINKED,
        "rank_inflow": RANK_INFLOW,
        "rank_step": RANK_STEP,
        "node_state": NODE_STATE,
        "rank_movement": RANK_MOVEMENT,
        "pagerank_fixed": PAGERANK_FIXED,
        "pagerank_raw_links": PAGERANK_RAW_LINKS,
        "pagerank_mixed_links": PAGERANK_MIXED_LINKS,
        "pagerank_converged": PAGERANK_CONVERGED,
        "pagerank_alpha_sweep": PAGERANK_ALPHA_SWEEP,
        "rank_trace": RANK_TRACE,
        "rank_snapshots": RANK_SNAPSHOTS,
        "ranking": RANKING,
        "ranking_top_k": RANKING_TOP_K,
        "ranking_export_tsv": RANKING_EXPORT_TSV,
        "ranking_export_tuple": RANKING_EXPORT_TUPLE,
        "dump_to_ranking": DUMP_TO_RANKING,
        "dump_to_ranking_converged": DUMP_TO_RANKING_CONVERGED,
        "variant_rank_comparison": VARIANT_RANK_COMPARISON,
        "rank_rule_divergence_top": RANK_RULE_DIVERGENCE_TOP,
        "edits_dedup": EDITS_DEDUP,
        "edits_stream_dedup": EDITS_STREAM_DEDUP,
        "edits_delivery_lag": EDITS_DELIVERY_LAG,
        "edits_current_pages": EDITS_CURRENT_PAGES,
        "edits_stream_current_pages": EDITS_STREAM_CURRENT_PAGES,
        "dump_apply_edits": DUMP_APPLY_EDITS,
        "refreshed_ranking": REFRESHED_RANKING,
        "dump_stream_graph": DUMP_STREAM_GRAPH,
        "ranking_edit_impact": RANKING_EDIT_IMPACT,
        "state_ranking": STATE_RANKING,
        "state_movement": STATE_MOVEMENT,
        "state_pagerank_fixed": STATE_PAGERANK_FIXED,
        "rank_resume": RANK_RESUME,
        "rank_resume_converged": RANK_RESUME_CONVERGED,
        "state_quarantine": STATE_QUARANTINE,
    }
