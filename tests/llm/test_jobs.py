"""The corpus jobs on sample data, on odd rows and on empty tables."""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tallyward.cli import build_parser, main
from tallyward.llm import jobs, jobs_sql
from tests.builders import values
from tests.comparison import assert_same_rows, get_query_plan

JOBS = (
    jobs.source_mix,
    jobs.secret_spans,
    jobs.similar_documents,
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.benchmark_contamination,
    jobs.exact_duplicates,
    jobs.pseudo_perplexities,
    jobs.document_languages,
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        yield connection


@pytest.fixture
def ask(spark, sample, database):
    """Runs a statement in which ``result`` is what a job gives for the sample."""

    def run(job, statement: str) -> list[tuple]:
        return (
            database.register("result", job(spark, sample).toArrow())
            .sql(statement)
            .fetchall()
        )

    return run


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["exact", "similar"],
)
def test_duplicates_equal_their_plain_sql(spark, sample, database, job, statement):
    result = job(spark, sample)
    expected = database.sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_every_source_comes_within_half_a_document_of_its_target(ask):
    misses = """SELECT abs(sum(taken) - max(target)) <= max(size) / 2 AND bool_and(taken <= 2 * size)
        FROM result GROUP BY source"""
    assert set(ask(jobs.source_mix, misses)) == {(True,)}


def test_held_out_quality_is_predicted(ask):
    recalls = """SELECT avg((predicted = quality)::INT)
        FROM result JOIN labels USING (doc_id) WHERE held_out GROUP BY quality"""
    assert min(ask(jobs.quality_scores, recalls)) >= (0.9,)


def test_held_out_languages_are_predicted(ask):
    accuracy = "SELECT avg((lang_pred = lang)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert ask(jobs.document_languages, accuracy) >= [(0.98,)]


def test_every_verbatim_item_is_found(ask):
    flags = """SELECT contaminated
        FROM result JOIN documents d USING (doc_id) JOIN benchmark b ON contains(d.text, b.text)"""
    assert set(ask(jobs.benchmark_contamination, flags)) == {(True,)}


def test_secret_counts_and_digests_agree_with_the_texts(ask):
    checks = """SELECT bool_and(n_hex = len(regexp_extract_all(text, '[0-9a-f]{16,}'))), sum(n_hex) > 0,
        bool_and(base_sha256 = sha256(coalesce(array_to_string(
            regexp_extract_all(spans, '(assign|access|hex):[0-9]+:[0-9]+'), ','), '')))
        FROM result JOIN documents USING (doc_id)"""
    assert ask(jobs.secret_spans, checks) == [(True, True, True)]


def test_an_assignment_is_reported_from_its_name_and_judged_by_its_value(
    spark, write_corpus
):
    # These credentials are made up for the test.
    cases = {
        f"é📚 Token = '{'a' * 16}'": (1, 0, 1, "assign:3:28,hex:12:28"),
        f"my_API_KEY:AKIA{'X' * 14}": (1, 1, 0, "assign:3:29,access:11:29"),
        f"{'0' * 15}apikey={'X' * 12}": (1, 0, 1, "hex:0:16,assign:15:34"),
        f"password={'X' * 11}": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    found = jobs.secret_spans(spark, write_corpus(documents=list(enumerate(cases))))
    expected = [
        (n, *case, hashlib.sha256(case[-1].encode()).hexdigest())
        for n, case in enumerate(cases.values())
    ]
    assert (
        values(found, "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256")
        == expected
    )


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.url_verdicts])
def test_native_jobs_stay_in_the_jvm(spark, sample, job):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop",
        get_query_plan(job(spark, sample)),
    )


def test_every_job_gives_a_row_per_odd_row_and_none_for_empty_tables(
    spark, odd_corpus, empty_corpus
):
    def check(job) -> None:
        odd = job(spark, odd_corpus)
        empty = job(spark, empty_corpus)
        source = spark.read.parquet(
            f"{odd_corpus}/{'pages' if job is jobs.url_verdicts else 'documents'}.parquet"
        )
        assert values(odd, odd.columns[0]) == values(
            source, odd.columns[0]
        ), job.__name__
        assert empty.isEmpty() and empty.dtypes == odd.dtypes, job.__name__

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(check, JOBS))


def test_every_job_copes_with_a_corpus_that_has_no_words_at_all(spark, write_corpus):
    blank = write_corpus(
        documents=[(1, None, "en"), (2, "", "en")],
        labels=[(1, 0), (2, 0)],
        benchmark=[(1, "an item of more than five words")],
        pages=[(1, None), (2, "")],
    )
    with ThreadPoolExecutor(3) as pool:
        assert set(pool.map(lambda job: len(job(spark, blank).collect()), JOBS)) == {2}


def test_a_job_runs_from_the_command_line(spark, sample, out):
    assert all(job.__name__ in build_parser(["llm.jobs"]).format_help() for job in JOBS)
    assert (
        main(["secret_spans", sample, "--save-result", out], job_modules=["llm.jobs"])
        == 0
    )
    assert (
        spark.read.parquet(out).count()
        == spark.read.parquet(f"{sample}/documents.parquet").count()
    )
