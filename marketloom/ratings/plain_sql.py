"""Reference implementations of the rating queries in DuckDB SQL, used for expected results in tests.

These join all pairs of users and all pairs of products. That is fine for small test tables, but the library avoids it.
"""

from marketloom.operators.plain_sql import histogram
from marketloom.operators.recommend.matrix import other_side


def current_ratings(ratings: str) -> str:
    return f"""
    SELECT user_id, product_id, rating, unix_time FROM {ratings} WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY unix_time DESC NULLS LAST, rating DESC) = 1"""


_HASH = "('0x' || md5(user_id || '|' || product_id)[:8])::BIGINT"

_PREPARED = f"""
WITH active AS (SELECT * FROM ({current_ratings("ratings")}) QUALIFY count(*) OVER (PARTITION BY user_id) >= 50),
prepared AS MATERIALIZED (
    SELECT *, {_HASH} % 100 < 20 AS is_test FROM active QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
),
training AS (SELECT * FROM prepared WHERE NOT is_test),
held_out AS (SELECT * FROM prepared WHERE is_test),
unrated AS (
    SELECT * FROM (SELECT DISTINCT user_id FROM training) CROSS JOIN (SELECT DISTINCT product_id FROM prepared)
    ANTI JOIN prepared USING (user_id, product_id)
),
activity AS (
    SELECT 'user' AS kind, user_id AS entity_id, count(*) AS n_ratings FROM prepared GROUP BY user_id
    UNION ALL SELECT 'product', product_id, count(*) FROM prepared GROUP BY product_id
),
averages AS (SELECT product_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM prepared GROUP BY ALL)"""


def _similarities_sql(side: str, training: str = "training") -> str:
    """Build a subquery of pairwise similarities, including both orderings of each pair and self-pairs."""
    return f"""(
    SELECT a.{side}_id AS one, b.{side}_id AS other, count(*) AS n_common,
           sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)) AS cosine,
           1 / (1 + avg(pow(a.rating - b.rating, 2))) AS msd,
           CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
                THEN corr(a.rating, b.rating) ELSE 0 END AS pearson
    FROM {training} AS a JOIN {training} AS b USING ({other_side(side)}_id) GROUP BY 1, 2
)"""


def _estimates_sql(
    side: str, measure: str, k: int, min_k: int, targets: str = "held_out"
) -> str:
    return f"""(
    SELECT t.*, coalesce(found, 0)::INT AS neighbours, neighbours < {min_k} AS is_fallback,
           CASE WHEN is_fallback THEN (SELECT avg(rating) FROM training) ELSE weighted END AS estimate
    FROM {targets} AS t LEFT JOIN (
        SELECT user_id, product_id, count(*) AS found, sum(weight * rating) / sum(weight) AS weighted
        FROM (
            SELECT t.user_id, t.product_id, r.rating, round({measure}, 9) AS weight
            FROM (SELECT DISTINCT user_id, product_id FROM {targets}) AS t
            JOIN training AS r USING ({other_side(side)}_id)
            JOIN {_similarities_sql(side)} ON one = t.{side}_id AND other = r.{side}_id
            WHERE weight > 0
            QUALIFY row_number() OVER (PARTITION BY t.user_id, t.product_id ORDER BY weight DESC, other) <= {k}
        ) GROUP BY ALL
    ) USING (user_id, product_id)
)"""


def _quality_metrics_sql(estimates: str, by: str) -> str:
    return f"""(
    SELECT {by}, sum(n)::BIGINT AS test_ratings, count(*) AS test_users, sum(stars) / sum(n) AS avg_rating,
           sqrt(sum(squares) / sum(n)) AS rmse, avg(coalesce(hits / nullif(recommended, 0), 0)) AS precision_at_10,
           avg(coalesce(hits / nullif(liked, 0), 0)) AS recall_at_10,
           coalesce(2 * precision_at_10 * recall_at_10 / nullif(precision_at_10 + recall_at_10, 0), 0) AS f1_at_10,
           sum(fallbacks) / sum(n) AS fallback_share
    FROM (
        SELECT {by}, count(*) AS n, sum(rating) AS stars, sum(pow(rating - estimate, 2)) AS squares,
               count(*) FILTER (is_fallback) AS fallbacks, count(*) FILTER (rating >= 3.5) AS liked,
               count(*) FILTER (is_shown) AS recommended, count(*) FILTER (is_shown AND rating >= 3.5) AS hits
        FROM (
            SELECT *, round(estimate, 9) >= 3.5
                AND row_number() OVER (PARTITION BY {by}, user_id ORDER BY round(estimate, 9) DESC, product_id) <= 10
                AS is_shown
            FROM {estimates} WHERE estimate IS NOT NULL
        ) GROUP BY {by}, user_id
    ) GROUP BY {by}
)"""


RATINGS_PREPARE = f"{_PREPARED} SELECT * FROM prepared"

RATINGS_PREVIEW = f"""{_PREPARED}
SELECT user_id, product_id, (row_number() OVER (ORDER BY user_id, product_id))::INT AS row_no, rating, unix_time,
       is_test
FROM prepared QUALIFY row_no <= 100
"""

_STAGES = {"raw": "ratings", "filtered": "prepared"}

RATINGS_STATS = _PREPARED + " UNION ALL ".join(f"""
SELECT '{stage}' AS stage, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
       count(*) AS n_ratings, 100 * (1 - coalesce(n_ratings / nullif(n_users * n_products, 0), 0)) AS sparsity,
       avg(rating) FILTER (isfinite(rating)) AS avg_rating, median(rating) FILTER (isfinite(rating)) AS median_rating
FROM {table}""" for stage, table in _STAGES.items())

RATINGS_STAR_DISTRIBUTION = _PREPARED + " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM {table} WHERE isfinite(rating) GROUP BY rating"""
    for stage, table in _STAGES.items()
)

RATINGS_MOST_ACTIVE = f"""{_PREPARED}
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY n_ratings DESC, entity_id))::INT AS rank, entity_id,
       n_ratings
FROM activity QUALIFY rank <= 20
"""

RATINGS_ACTIVITY_HISTOGRAMS = f"""{_PREPARED},
vals AS (SELECT kind, n_ratings::DOUBLE AS v FROM activity), {histogram("kind", "50")}
SELECT * EXCLUDE (n), n AS entities, log10(nullif(n, 0)) AS log_entities FROM bars
"""

PRODUCT_RATING_SUMMARY = f"""
SELECT product_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY round(avg(rating), 9) DESC, product_id) AS rank
FROM ({current_ratings("ratings")}) GROUP BY product_id
"""

POPULAR_PRODUCTS = _PREPARED + " UNION ALL ".join(
    f"""
SELECT {min_ratings} AS min_ratings, (row_number() OVER (ORDER BY round(avg_rating, 9) DESC, product_id))::INT AS rank, *
FROM averages WHERE n_ratings >= {min_ratings} QUALIFY rank <= {top_n}"""
    for min_ratings, top_n in ((50, 10), (100, 5))
)

COLD_START_RECOMMENDATIONS = f"""{_PREPARED}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(avg_rating, 9) DESC, product_id))::INT AS rank,
       product_id, avg_rating
FROM (SELECT user_id FROM rating_requests WHERE user_id IS NOT NULL EXCEPT SELECT user_id FROM training)
CROSS JOIN (SELECT * FROM averages WHERE n_ratings >= 50)
ANTI JOIN ratings USING (user_id, product_id)
QUALIFY rank <= 10
"""

USER_TOP_HISTORY = f"""{_PREPARED}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, product_id))::INT AS rank, product_id,
       rating, count(*) OVER (PARTITION BY user_id) AS n_rated
FROM prepared QUALIFY rank <= 10
"""

USERS_WITHOUT_PRODUCT = """
SELECT * FROM (SELECT DISTINCT user_id FROM ratings)
CROSS JOIN (SELECT product_id FROM ratings GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
ANTI JOIN ratings USING (user_id, product_id)
"""

USER_RATING_VECTORS = f"""{_PREPARED}
SELECT user_id, list(product_id ORDER BY product_id) AS product_ids, list(rating ORDER BY product_id) AS ratings,
       (SELECT count(*) FROM averages) - count(*) AS n_unrated
FROM prepared GROUP BY user_id
"""


def _similarity_table_sql(side: str) -> str:
    return f"""{_PREPARED}
SELECT one AS {side}_a, other AS {side}_b, n_common, cosine, msd, pearson FROM {_similarities_sql(side)} WHERE one < other
"""


def _most_similar_sql(side: str) -> str:
    return f"""{_PREPARED}
SELECT one AS {side}_id, (row_number() OVER (PARTITION BY one ORDER BY round(cosine, 9) DESC, other))::INT AS rank,
       other AS neighbour_id, round(cosine, 9) AS similarity, n_common
FROM {_similarities_sql(side)} WHERE one != other QUALIFY rank <= 5
"""


USER_SIMILARITY = _similarity_table_sql("user")
PRODUCT_SIMILARITY = _similarity_table_sql("product")
SIMILAR_USERS = _most_similar_sql("user")
SIMILAR_PRODUCTS = _most_similar_sql("product")

_BASELINES = f"""{_PREPARED},
deviations AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS deviation FROM training),
user_0 AS (SELECT DISTINCT user_id, 0.0 AS bias FROM training)""" + "".join(
    f""",
{side}_{iteration} AS MATERIALIZED (
    SELECT {side}_id, count(*) AS n_ratings, sum(deviation - known.bias) / ({damping} + count(*)) AS bias
    FROM deviations JOIN {other_side(side)}_{iteration - (side == "product")} AS known USING ({other_side(side)}_id)
    GROUP BY {side}_id
)""" for iteration in range(1, 11) for side, damping in (("product", 10), ("user", 15))
)

RATING_BASELINES = f"""{_BASELINES}
SELECT *, (SELECT avg(rating) FROM training) AS global_mean
FROM (
    SELECT 'user' AS kind, user_id AS entity_id, n_ratings, bias FROM user_10
    UNION ALL SELECT 'product', * FROM product_10
)
"""

USER_BASELINE_SIMILARITY = f"""{_BASELINES},
residuals AS (
    SELECT user_id, product_id, deviation - u.bias - p.bias AS r
    FROM deviations JOIN user_10 AS u USING (user_id) JOIN product_10 AS p USING (product_id)
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       coalesce(sum(a.r * b.r) / nullif(sqrt(sum(a.r * a.r) * sum(b.r * b.r)), 0), 0) * (n_common - 1) / (n_common + 99)
           AS similarity
FROM residuals AS a JOIN residuals AS b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING n_common >= 2
"""

_USER_KNN = ("user", "cosine", 60, 5)
_ITEM_KNN = ("product", "cosine", 30, 6)
_PREDICTIONS = f"{_PREPARED} SELECT user_id, product_id, rating, estimate, neighbours, is_fallback FROM "

USER_KNN_PREDICTIONS = _PREDICTIONS + _estimates_sql(*_USER_KNN)
ITEM_KNN_PREDICTIONS = _PREDICTIONS + _estimates_sql(*_ITEM_KNN)

REQUESTED_PAIR_ESTIMATES = f"""{_PREPARED},
requests AS (SELECT DISTINCT request_id, user_id, product_id FROM rating_requests)
SELECT request_id, u.user_id, u.product_id, rating AS known_rating, u.estimate AS user_estimate,
       u.is_fallback AS user_fallback, i.estimate AS item_estimate, i.is_fallback AS item_fallback
FROM {_estimates_sql(*_USER_KNN, "requests")} AS u LEFT JOIN training USING (user_id, product_id)
JOIN {_estimates_sql(*_ITEM_KNN, "requests")} AS i USING (request_id)
"""

_MODELS = {
    "user_default": ("user", "cosine", 40, 1),
    "user_tuned": _USER_KNN,
    "item_default": ("product", "msd", 40, 1),
    "item_tuned": _ITEM_KNN,
}
_ALL_ESTIMATES = " UNION ALL ".join(
    f"SELECT '{name}' AS model, * FROM {_estimates_sql(*setting)}"
    for name, setting in _MODELS.items()
)

KNN_EVALUATION = f"""{_PREPARED},
estimated AS ({_ALL_ESTIMATES})
SELECT model, rmse, precision_at_10, recall_at_10, f1_at_10, fallback_share FROM {_quality_metrics_sql("estimated", "model")}
"""

RECOMMENDER_MONTHLY_QUALITY = f"""{_PREPARED},
estimated AS (
    SELECT *, strftime(make_timestamp(unix_time * 1000000), '%Y-%m') AS rating_month
    FROM {_estimates_sql(*_ITEM_KNN)} WHERE unix_time > 0 AND unix_time < 4102444800
)
SELECT * EXCLUDE (f1_at_10, fallback_share) FROM {_quality_metrics_sql("estimated", "rating_month")}
"""


def _grid_search_sql(
    side: str, measures: tuple[str, ...], ks: tuple[int, ...], min_ks: tuple[int, ...]
) -> str:
    def sorted_neighbours_sql(fold: int) -> str:
        training_folds = f"(FROM folded WHERE fold != {fold})"
        return f"""
    SELECT user_id, product_id, measure, list(weight ORDER BY weight DESC, other) AS weights,
           list(rating ORDER BY weight DESC, other) AS stars
    FROM (
        SELECT t.user_id, t.product_id, r.rating, other, unnest({list(measures)}) AS measure,
               round(unnest([{", ".join(measures)}]), 9) AS weight
        FROM folded AS t JOIN {training_folds} AS r USING ({other_side(side)}_id)
        JOIN {_similarities_sql(side, training_folds)} ON one = t.{side}_id AND other = r.{side}_id
        WHERE t.fold = {fold}
    ) WHERE weight > 0 GROUP BY ALL"""

    return f"""{_PREPARED},
folded AS MATERIALIZED (SELECT *, {_HASH} % 3 AS fold FROM prepared),
errors AS (
    SELECT measure, k, min_k, sqrt(avg(pow(rating - CASE WHEN len(weights[:k]) >= min_k
        THEN list_dot_product(weights[:k], stars[:k]) / list_sum(weights[:k]) ELSE mean END, 2))) AS rmse
    FROM (SELECT *, (SELECT avg(rating) FROM folded AS rest WHERE rest.fold != own.fold) AS mean FROM folded AS own)
    CROSS JOIN (SELECT unnest({list(measures)}) AS measure)
    LEFT JOIN ({" UNION ALL ".join(map(sorted_neighbours_sql, range(3)))}) USING (user_id, product_id, measure)
    CROSS JOIN (SELECT unnest({list(ks)}) AS k) CROSS JOIN (SELECT unnest({list(min_ks)}) AS min_k)
    GROUP BY measure, k, min_k, fold
)
SELECT measure, k, min_k, avg(rmse) AS mean_rmse,
       row_number() OVER (ORDER BY round(avg(rmse), 9), measure, k, min_k) = 1 AS is_best
FROM errors GROUP BY measure, k, min_k HAVING count(*) = 3
"""


USER_KNN_GRID_SEARCH = _grid_search_sql(
    "user", ("cosine", "pearson"), (20, 40, 60), (1, 3, 5)
)
ITEM_KNN_GRID_SEARCH = _grid_search_sql(
    "product", ("cosine", "msd"), (10, 20, 30), (3, 6, 9)
)

USER_KNN_RECOMMENDATIONS = f"""{_PREPARED}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rounded DESC, product_id))::INT AS rank, product_id,
       rounded AS estimate, is_fallback
FROM (
    SELECT *, round_even(round(estimate * 1e9) / 1e6, 0) / 1000 AS rounded
    FROM {_estimates_sql(*_USER_KNN, "unrated")} WHERE round(estimate, 9) >= 3.5
)
QUALIFY rank <= 10
"""

ITEM_KNN_RECOMMENDATIONS = f"""{_PREPARED}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(estimate, 9) DESC, product_id))::INT AS rank,
       product_id, estimate, is_fallback
FROM {_estimates_sql(*_ITEM_KNN, "unrated")} QUALIFY rank <= 5
"""

# Requires a view named ``recommended`` containing the recommendations to explain.
REASONS_FOR_RECOMMENDED = f"""{_PREPARED}
SELECT * FROM (SELECT user_id, rank, product_id, estimate FROM recommended) LEFT JOIN (
    SELECT r.user_id, r.product_id, other AS liked_product_id, rating AS liked_rating, round(cosine, 9) AS similarity
    FROM recommended AS r JOIN training AS t ON t.user_id = r.user_id AND rating >= 3.5
    JOIN {_similarities_sql("product")} ON one = r.product_id AND other = t.product_id
    QUALIFY row_number() OVER (PARTITION BY r.user_id, r.product_id ORDER BY round(cosine, 9) DESC, other) = 1
) USING (user_id, product_id)
"""
