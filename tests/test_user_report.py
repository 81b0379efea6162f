"""The report per user agrees with the analyses it is made of."""

from __future__ import annotations

from trailscope.operators import activity_stats as acts
from trailscope.operators import movement as mv
from trailscope.operators import points as pts
from trailscope.operators import proximity as px
from trailscope.plans import loads
from trailscope.sources import loader
from tests.conftest import data_dir


def test_report_repeats_what_each_analysis_says(spark, scratch):
    got = {r.user_id: r for r in loads.tree_user_report(spark, data_dir("sf0.001"), f"{scratch}/store").collect()}
    store = loader.read_published(spark, f"{scratch}/store")
    activity, points = store.activity, store.track_point
    assert {u: r.has_labels for u, r in got.items()} == {r.id: r.has_labels for r in store.gps_user.collect()}

    def same(name, found, default):
        expected = {r[0]: r[1] for r in found.collect()}
        assert {u: r[name] for u, r in got.items()} == {u: expected.get(u, default) for u in got}, name

    same("n_activities", acts.activities_per_user(activity), 0)
    same("n_points", pts.points_per_user(activity, points), 0)
    same("n_modes", acts.mode_variety(activity), 0)
    same("n_overnight", acts.overnight_activities(activity).groupBy("user_id").count(), 0)
    same("n_repeated", acts.duplicate_activities(activity).groupBy("user_id").count(), 0)
    same("altitude_gain", mv.altitude_gain_per_user(activity, points), None)
    same("n_invalid", mv.invalid_activities_per_user(activity, points), 0)
    same("main_mode", acts.most_used_mode_per_user(activity).select("user_id", "transportation_mode"), None)
    assert {u for u, r in got.items() if r.took_bus} == {r.user_id for r in acts.users_by_mode(activity).collect()}
    assert {u for u, r in got.items() if r.met_others} == {r.user_id for r in px.proximity_users(activity, points).collect()}
    longest: dict = {}
    for r in mv.daily_distance_by_user_mode(activity, points).collect():
        longest[r.user_id] = max(r.total_km, longest.get(r.user_id, 0.0))
    assert all(abs((r.longest_day_km or 0) - longest.get(u, 0)) < 1e-9 and (r.longest_day_km is None) == (u not in longest) for u, r in got.items())
