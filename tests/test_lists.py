"""Friend-based and global lists on hand-made libraries: how they are built, served and refreshed."""

from random import Random

from playledger.plans import recommend
from playledger.plans.sql import equivalent_sql
from tests.odd_rows import friend_list, library, reply
from tests.support import assert_matches_sql, get_physical_plan, settings, write_inputs

CATALOG = list(
    enumerate(
        f'{{"steam_appid": {appid}, "name": "{name}"}}'
        for appid, name in ["1a", "2b", "2c"]
    )
)


def test_long_libraries_with_many_followers_are_shared_without_changing_any_list(
    spark, tmp_path
):
    random = Random(1)

    def random_library(account, size):
        return library(
            account,
            *[
                (random.randrange(900), random.choice([None, *range(-3, 40)]))
                for _ in range(size)
            ],
        )

    fans = [f"fan{number}" for number in range(60)]
    stars = ["star", "star", "star", "idol"]
    data = write_inputs(
        tmp_path,
        friend_lists=[
            friend_list(one, *random.choices(stars * 8 + fans, k=4))
            for one in fans + stars
        ],
        owned_games=[random_library(one, 30) for one in fans]
        + [random_library(one, 400) for one in stars],
        game_details=[(appid, f'{{"steam_appid": {appid}}}') for appid in range(900)],
    )
    in_small_steps = {
        "spark.playledger.skew.minRows": "20",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for job in (
        recommend.recommend_from_friends_all,
        recommend.recommend_unowned_from_friends,
    ):
        with settings(spark, in_small_steps):
            lists = job(spark, data)
            assert "[star,idol]" in get_physical_plan(lists)
            assert_matches_sql(lists, data, equivalent_sql(job.__name__))
