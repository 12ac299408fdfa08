"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``sql/NAME.sql`` computes what the job of that name returns, over the
tables registered as views under their names.  Three fragments are shared:
``_analyzed.sql`` (the analyzer and the postings), ``_keywords.sql`` (the
distinct search log with keywords) and ``_answers.sql`` (each query's best documents).  The stop list is Spark's English list,
read from the ``spark-mllib`` jar, plus the two extra words.
"""

from __future__ import annotations

from pathlib import Path

from versedex.functions.stopwords import EXTRA_STOP_WORDS, _from_jar

_DIR = Path(__file__).with_name("sql")


def _stop_list_literal() -> str:
    words = [w.lower() for w in (*_from_jar(), *EXTRA_STOP_WORDS)]
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def render(name: str) -> str:
    """The SQL text of one reference query, with shared fragments and the stop list filled in."""
    text = (_DIR / f"{name}.sql").read_text()
    fragments = {"{{ANALYZED}}": "_analyzed", "{{KEYWORDS}}": "_keywords", "{{ANSWERS}}": "_answers"}
    for mark, frag in fragments.items():
        if mark in text:
            body = "\n".join(
                line for line in (_DIR / f"{frag}.sql").read_text().splitlines() if not line.startswith("--")
            )
            text = text.replace(mark, body)
    return text.replace("{{STOP_WORDS}}", _stop_list_literal())


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


# Results without floating-point sums, or ranked by rounded ones, so both engines give identical rows.
EXACT = (
    "corpus_size", "term_frequency", "document_frequency", "token_occurrences", "corpus_summary",
    "collection_summary", "document_length_stats", "stop_word_candidates", "dedupe_file_changes",
    "late_change_report", "check_references", "judge_agreement", "resolve_genre_labels",
    "exact_duplicate_documents", "keyword_popularity_daily", "client_daily_usage", "top_queries",
    "zero_result_queries", "validate_lyric_files", "strip_contractions", "client_search_sessions",
    "keyword_coverage_daily", "trending_keywords_weekly",
    "search_query_log_latency", "query_completions", "suggest_spellings", "grading_worklist",
    "search_matching_lines", "next_query_suggestions",
)


def oracle_queries() -> dict[str, str]:
    """Reference SQL of the jobs whose results carry no floating-point sums."""
    return {name: render(name) for name in EXACT}
