"""Jobs paired with the reference SQL that states their result."""

from changefeed.plans import counts, orders, recovery, reports, selection
from changefeed.streaming import change_count, cold_start, order_figures, order_location, silences

CASES = {
    "change_peaks": change_count.replay_change_peaks,
    "change_delays": reports.change_delay_report,
    "silences": silences.replay_silence_watch,
    "history_audit": reports.count_history_audit,
    "order_figures": order_figures.replay_order_figures,
    "hash_versions": change_count.replay_hash_versions,
    "orders_per_region_day": reports.orders_per_region_day,
    "missing_phone_regions": reports.missing_phone_regions,
    "late_records": reports.late_record_report,
    "complete_orders": orders.complete_order_changes,
    "located_orders": orders.order_locations,
    "located_order_images": orders.order_locations_all_images,
    "located_orders_after_restart": orders.order_locations_after_restart,
    "rejected_orders": order_location.replay_quarantine,
    "record_validation": orders.change_record_validation,
    "keyed_changes": counts.keyed_change_messages,
    "window_counts": counts.window_change_counts,
    "running_day_counts": counts.running_day_counts,
    "daily_totals": counts.daily_change_totals,
    "wide_counter_view": counts.wide_counter_view,
    "day_totals": counts.day_totals,
    "closed_day_archive": counts.closed_day_archive,
    "day_totals_after_restart": counts.day_totals_after_restart,
    "latest_snapshot": recovery.latest_counter_snapshot,
    "unarchived_counts": recovery.unarchived_counts,
    "cold_start_counters": recovery.counter_cold_start,
    "merged_counts": recovery.merged_counts,
    "upserted_hash": recovery.snapshot_upsert,
    "seeded_running_counts": recovery.seeded_running_counts,
    "json_arrays": selection.json_array_messages,
    "messages_with_key": selection.messages_with_key,
    "messages_with_string_value": selection.messages_with_string_value,
}

# Live jobs whose result equals that of a batch plan above.
LIVE_CASES = {
    "located_orders": order_location.replay_order_location,
    "located_orders_after_restart": order_location.replay_order_location_restart,
    "day_totals": change_count.replay_change_count,
    "day_totals_after_restart": change_count.replay_change_count_restart,
    "closed_day_archive": change_count.replay_day_close,
    "cold_start_counters": cold_start.replay_cold_start,
}
