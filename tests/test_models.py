"""Tests for model quality on held-out posts, data leakage and insufficient training data."""

import shutil
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from feedmart.models import queries, suggestions, topics
from feedmart.models.engagement import EngagementModel
from feedmart.models.sentiment import SentimentModel
from feedmart.schemas import POST_TAGS, POSTS
from feedmart.sources.tables import Tables
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    post,
    rows,
    connect_duckdb,
    tags,
    write_tables,
)

TRAINING_FILTER = "post_timestamp < DATE '2024-03-01'"
BEFORE = "2024-02-29T23:59:59.999999"
AFTER = "2024-03-01T00:00"


@pytest.fixture(scope="module")
def sql(sample_dir):
    with connect_duckdb(sample_dir) as conn:
        yield lambda query: conn.sql(query).fetchall()


def test_engagement_beats_mean_baseline_without_target_leakage(
    spark, sample_dir, sql, tmp_path
):
    predictions = rows(queries.predict_post_engagement(spark, sample_dir))
    target_expr = (
        "ln(1 + greatest(0, 2 * total_reactions + 3 * shares::BIGINT + comments_count))"
    )
    held_out = sql(
        f"SELECT post_id, {target_expr} FROM stg_posts WHERE NOT {TRAINING_FILTER}"
    )
    assert_same_rows([row[:2] for row in predictions], held_out)

    ((mean,),) = sql(
        f"SELECT avg({target_expr}) FROM stg_posts WHERE {TRAINING_FILTER}"
    )
    _, actual, predicted = np.array(predictions).T
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(actual - mean)

    shutil.copy(f"{sample_dir}/stg_post_tags.parquet", tmp_path)
    counters = ("shares", "total_reactions", "comments_count")
    masked_columns = ", ".join(
        f"if({TRAINING_FILTER}, {name}, 0) AS {name}" for name in counters
    )
    with connect_duckdb(sample_dir) as conn:
        posts_query = f"SELECT * REPLACE ({masked_columns}) FROM stg_posts"
        conn.sql(f"COPY ({posts_query}) TO '{tmp_path}/stg_posts.parquet'")
    masked_predictions = rows(queries.predict_post_engagement(spark, str(tmp_path)))
    assert [row[2] for row in masked_predictions] == pytest.approx(predicted.tolist())


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], 0),
        ([post(1, 1, BEFORE, shares=1)], np.log(4)),
        ([post(1, 1, BEFORE)] * 2, 0),
    ],
)
def test_engagement_handles_empty_or_minimal_training_data(
    spark, tmp_path, training, expected
):
    posts = [*training, post(2, None, AFTER, shares=-1), post(3, 1, None)]
    data_dir = write_tables(tmp_path, stg_posts=posts, stg_post_tags=tags({2: ["new"]}))
    predictions = rows(queries.predict_post_engagement(spark, data_dir))
    assert predictions == [(2, 0, pytest.approx(expected))]


def test_sentiment_meets_macro_recall_threshold(spark, sample_dir, sql):
    predictions = rows(queries.predict_post_sentiment(spark, sample_dir))
    held_out = sql(
        f"SELECT post_id FROM stg_posts WHERE NOT {TRAINING_FILTER} AND total_reactions > 0"
    )
    assert [row[:1] for row in predictions] == sorted(held_out)
    hits_by_class = defaultdict(list)
    for _, actual, predicted in predictions:
        hits_by_class[actual].append(actual == predicted)
    assert len(hits_by_class) == 5
    assert np.mean([np.mean(hits) for hits in hits_by_class.values()]) >= 0.6


def test_sentiment_handles_long_and_non_latin_text(spark, tmp_path):
    posts = [
        post(1, time=BEFORE, post_text="Tears 泣 😢", sad=1),
        post(2, time=BEFORE, post_text="Outrage 怒 😡", angry=1),
        post(3, time=AFTER, post_text="so " * 20_000 + "OUTRAGE", like=1),
        post(4, time=AFTER, post_text="激怒", like=1),
        post(5, time=AFTER, post_text="oh😢", wow=1, haha=1),
        post(6, time=AFTER, post_text=None, like=1),
        post(7, time=AFTER, post_text="", angry=1),
    ]
    labels = rows(
        queries.predict_post_sentiment(spark, write_tables(tmp_path, stg_posts=posts))
    )
    assert labels[:3] == [
        (3, "Positive", "Negative"),
        (4, "Positive", "Negative"),
        (5, "Funny / Sarcasm", "Sad / Empathetic"),
    ]
    assert labels[3][2] == labels[4][2] is not None


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], "Positive"), ([post(1, 1, BEFORE, angry=1)], "Negative")],
)
def test_sentiment_handles_fewer_than_two_training_classes(
    spark, tmp_path, training, expected
):
    data_dir = write_tables(tmp_path, stg_posts=[*training, post(2, 1, AFTER, love=1)])
    assert rows(queries.predict_post_sentiment(spark, data_dir)) == [
        (2, "Positive", expected)
    ]


def test_saved_models_score_new_posts(spark, sample_dir, tmp_path):
    engagement = queries.predict_post_engagement(spark, sample_dir, str(tmp_path))
    sentiment = queries.predict_post_sentiment(spark, sample_dir, str(tmp_path))
    post_id, _, label = sentiment.first()
    expected = engagement.filter(f"post_id = {post_id}").first().predicted_log_score

    tables = Tables(spark, sample_dir)
    snapshot = Tables(spark, str(tmp_path)).committed
    unlabeled_post = tables.posts.filter(f"post_id = {post_id}").select(
        "post_id", "user_id", "post_timestamp", "post_text"
    )
    assert (
        SentimentModel.load(snapshot)
        .predict(unlabeled_post)
        .first()
        .predicted_sentiment
        == label
    )
    scored = EngagementModel.load(snapshot).predict(unlabeled_post, tables.post_tags)
    assert rows(scored) == [(post_id, pytest.approx(expected))]


def test_segments_explain_most_variance(spark, sample_dir):
    authors = np.array(rows(queries.segment_creators(spark, sample_dir)))
    features, segment = authors[:, 1:7], authors[:, 7]

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert features.sum(axis=1) == pytest.approx(1)
    assert set(segment) == set(range(6))
    assert sum(
        sum_of_squares(features[segment == n]) for n in range(6)
    ) <= 0.4 * sum_of_squares(features)


def test_identical_reaction_distributions_get_same_segment(spark, tmp_path):
    posts = [post(1, 1, love=1, sad=3), post(2, 2, love=2), post(3, 2, sad=6)]
    posts += [post(4, 3), post(5, None, wow=1)]
    segmented = queries.segment_creators(spark, write_tables(tmp_path, stg_posts=posts))
    assert rows(segmented) == [(author, 0.25, 0, 0, 0, 0.75, 0, 0) for author in (1, 2)]


def test_suggested_tags_are_new_and_beat_popularity_baseline(spark, sample_dir, sql):
    def get_tags_by_author(condition):
        return dict(sql(f"""
                SELECT user_id, list(DISTINCT tag) FROM stg_posts JOIN stg_post_tags USING (post_id)
                WHERE user_id IS NOT NULL AND {condition} GROUP BY user_id
            """))

    train_tags = get_tags_by_author(TRAINING_FILTER)
    test_tags = get_tags_by_author(f"NOT {TRAINING_FILTER}")
    author_counts = Counter(
        tag for author_tags in train_tags.values() for tag in author_tags
    )
    popular = sorted(author_counts, key=lambda tag: (-author_counts[tag], tag))
    suggested = defaultdict(set)
    for author, rank_no, tag in rows(queries.recommend_tags(spark, sample_dir)):
        suggested[author].add(tag)
        assert rank_no == len(suggested[author])
        assert tag in author_counts and tag not in train_tags[author]
    assert {
        author: len(author_tags) for author, author_tags in suggested.items()
    } == dict.fromkeys(train_tags, 10)

    def count_hits(suggest):
        return sum(
            not set(suggest(author)).isdisjoint(test_tags.get(author, []))
            for author in train_tags
        )

    baseline = count_hits(
        lambda author: islice((t for t in popular if t not in train_tags[author]), 10)
    )
    assert count_hits(suggested.get) >= 1.4 * baseline


def test_suggests_remaining_tags_when_author_has_used_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "_PLACES_PER_ROW", 7)
    common = [f"common {n:02}" for n in range(40)]
    suggested = suggestions.suggest_tags(
        make_dataframe(spark, POSTS, [post(1, 1), post(2, 2), post(3, None)]),
        make_dataframe(
            spark,
            POST_TAGS,
            tags({1: common, 2: [*common, "rare", "rarer"], 3: ["unsigned"]}),
        ),
    )
    assert rows(suggested) == [(1, 1, "rare"), (1, 2, "rarer")]


def test_topics_have_high_modularity_and_are_named_after_most_frequent_tag(
    spark, sample_dir, sql
):
    assigned = rows(queries.discover_tag_topics(spark, sample_dir))
    frequent_tags = sql(
        "SELECT tag, count(*) FROM stg_post_tags GROUP BY tag HAVING count(*) >= 5"
    )
    assert [row[:2] for row in assigned] == sorted(frequent_tags)
    for name in {topic for _, _, topic in assigned}:
        assert (
            min(
                (-post_count, tag)
                for tag, post_count, topic in assigned
                if topic == name
            )[1]
            == name
        )

    topic = {tag: name for tag, _, name in assigned}
    tag_pairs = sql(
        "SELECT a.tag, b.tag FROM stg_post_tags a JOIN stg_post_tags b USING (post_id)"
    )
    topic_pairs = [
        (topic[a], topic[b])
        for a, b in tag_pairs
        if a != b and a in topic and b in topic
    ]
    random_baseline = sum(
        (n / len(topic_pairs)) ** 2 for n in Counter(a for a, _ in topic_pairs).values()
    )
    assert np.mean([a == b for a, b in topic_pairs]) - random_baseline >= 0.38


def test_tags_of_one_post_share_topic_regardless_of_tag_count(spark):
    tags_by_post = {
        size: [f"{size} {n}" for n in range(size)] for size in (2, 64, 65, 5000)
    }
    assigned = topics.assign_tag_topics(
        make_dataframe(spark, POST_TAGS, tags(tags_by_post)), min_posts=1
    )
    assert dict(rows(assigned.groupBy("topic").count())) == {
        f"{size} 0": size for size in tags_by_post
    }


def test_suggestions_avoid_pair_explosion_for_posts_sharing_20000_tags(spark):
    shared = [f"shared {n}" for n in range(20_000)]
    suggested = suggestions.suggest_tags(
        make_dataframe(spark, POSTS, [post(1, 1), post(2, 2)]),
        make_dataframe(spark, POST_TAGS, tags({1: shared, 2: [*shared, "extra"]})),
    )
    assert rows(suggested) == [(1, 1, "extra")]


def test_candidates_outside_top_k_are_pruned_before_ranking(spark, monkeypatch):
    ranked = []
    top_rows_per_group = suggestions.top_rows_per_group

    def spy_top_rows_per_group(candidates, *args):
        ranked.extend(tag for (tag,) in rows(candidates.filter("user_id = 1"), "tag"))
        return top_rows_per_group(candidates, *args)

    monkeypatch.setattr(suggestions, "top_rows_per_group", spy_top_rows_per_group)
    author_tags = {n: ["a0"] for n in range(9)} | {9: ["b0"]}
    other_tags = {10: [f"a{n}" for n in range(6)], 11: [f"b{n}" for n in range(6)]}
    suggested = suggestions.suggest_tags(
        make_dataframe(
            spark,
            POSTS,
            [post(n, 1 if n in author_tags else 2) for n in author_tags | other_tags],
        ),
        make_dataframe(spark, POST_TAGS, tags(author_tags | other_tags)),
        limit=2,
    )
    assert rows(suggested) == [(1, 1, "a1"), (1, 2, "a2")]
    assert ranked == ["a1", "a2"]
