import pytest
from _compare import assert_same_rows
from conftest import duck_for

from rowforge.plans import analytics, ratings

CASES = [
    ("genre_rating_summary", analytics.genre_rating_summary, analytics.GENRE_RATING_SUMMARY_SQL),
    ("top_titles_per_genre", analytics.top_titles_per_genre, analytics.TOP_TITLES_PER_GENRE_SQL),
    ("titles_per_decade_and_type", analytics.titles_per_decade_and_type, analytics.TITLES_PER_DECADE_AND_TYPE_SQL),
    ("series_episode_summary", analytics.series_episode_summary, analytics.SERIES_EPISODE_SUMMARY_SQL),
    ("series_season_ratings", analytics.series_season_ratings, analytics.SERIES_SEASON_RATINGS_SQL),
    ("person_credit_counts", analytics.person_credit_counts, analytics.PERSON_CREDIT_COUNTS_SQL),
    ("person_career_span", analytics.person_career_span, analytics.PERSON_CAREER_SPAN_SQL),
    ("director_writer_titles", analytics.director_writer_titles, analytics.DIRECTOR_WRITER_TITLES_SQL),
    ("known_for_without_credit", analytics.known_for_without_credit, analytics.KNOWN_FOR_WITHOUT_CREDIT_SQL),
    ("crew_profession_gaps", analytics.crew_profession_gaps, analytics.CREW_PROFESSION_GAPS_SQL),
    ("job_spelling_variants", analytics.job_spelling_variants, analytics.JOB_SPELLING_VARIANTS_SQL),
    ("upsert_current_ratings", ratings.upsert_current_ratings, ratings.UPSERT_CURRENT_RATINGS_SQL),
    ("ratings_as_of_date", ratings.ratings_as_of_date, ratings.RATINGS_AS_OF_DATE_SQL),
    ("rating_vote_changes", ratings.rating_vote_changes, ratings.RATING_VOTE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())
