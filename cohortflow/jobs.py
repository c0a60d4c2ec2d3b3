"""Named batch jobs, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans import approx, dates, drivers, flow, journeys, markov, models, monthly, moves, paths, quality, versions

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # paths from snapshots
    "cohort_paths": paths.cohort_paths,
    "population_paths": paths.population_paths,
    "label_gaps": paths.label_gaps,
    "pivot_snapshots": paths.pivot_snapshots,
    "count_paths": paths.count_paths,
    "never_moved_share": paths.never_moved_share,
    "cohort_links_by_product": paths.cohort_links_by_product,
    "cohort_paths_by_region": paths.cohort_paths_by_region,
    "flow_links_from_snapshots": paths.flow_links_from_snapshots,
    "flow_nodes_from_snapshots": paths.flow_nodes_from_snapshots,
    "segment_flow_report": paths.segment_flow_report,
    # flow graphs from exported paths
    "flow_links": flow.flow_links,
    "flow_nodes": flow.flow_nodes,
    "flow_graph_export": flow.flow_graph_export,
    "rank_states": flow.rank_states,
    "node_offsets": flow.node_offsets,
    "state_attributes": flow.state_attributes,
    "ordered_graph": flow.ordered_graph,
    "pair_transitions": flow.pair_transitions,
    "transition_measures": flow.transition_measures,
    "custom_measure": flow.custom_measure,
    "first_last_measures": flow.first_last_measures,
    "distinct_states": flow.distinct_states,
    "stack_stages": flow.stack_stages,
    "qualify_states": flow.qualify_states,
    "split_node_keys": flow.split_node_keys,
    "scale_counts": flow.scale_counts,
    "top_paths": flow.top_paths,
    "path_prefix_rollup": flow.path_prefix_rollup,
    "flow_links_by_region": flow.flow_links_by_region,
    # month states
    "monthly_segment_counts": monthly.monthly_segment_counts,
    "transition_matrix": monthly.transition_matrix,
    "transition_matrix_by_product": monthly.transition_matrix_by_product,
    "churn_by_month": monthly.churn_by_month,
    "new_entrants_by_month": monthly.new_entrants_by_month,
    "retention_curve": monthly.retention_curve,
    "segment_history": monthly.segment_history,
    "segment_tenure": monthly.segment_tenure,
    "returns_after_gap": monthly.returns_after_gap,
    "balance_by_segment_month": monthly.balance_by_segment_month,
    "segment_balance_migration": monthly.segment_balance_migration,
    "activity_by_segment": monthly.activity_by_segment,
    "transition_probabilities": markov.transition_probabilities,
    "steady_state_distribution": markov.steady_state_distribution,
    "segment_forecast": markov.segment_forecast,
    # load quality
    "recode_values": quality.recode_values,
    "snapshot_conflicts": quality.snapshot_conflicts,
    "offgrid_snapshot_rows": quality.offgrid_snapshot_rows,
    "latest_snapshot": quality.latest_snapshot,
    "late_restatements": quality.late_restatements,
    "label_variants": quality.label_variants,
    "orphan_activity": quality.orphan_activity,
    "duplicate_activity": quality.duplicate_activity,
    "event_day_check": quality.event_day_check,
    # dates
    "exclude_date_range": dates.exclude_date_range,
    "compact_dates": dates.compact_dates,
    "shift_dates": dates.shift_dates,
    "activity_date_chunks": dates.activity_date_chunks,
    "halve_date_ranges": dates.halve_date_ranges,
    # approximate answers
    "approx_customers_by_date": approx.approx_customers_by_date,
    "approx_balance_quantiles": approx.approx_balance_quantiles,
    "approx_daily_active_customers": approx.approx_daily_active_customers,
    "approx_top_paths": approx.approx_top_paths,
    # models
    "next_segment_model": models.next_segment_model,
    "churn_propensity": models.churn_propensity,
    # moves and versions
    "population_flow_chart": paths.population_flow_chart,
    "last_activity_before_move": moves.last_activity_before_move,
    "dwell_before_exit": moves.dwell_before_exit,
    "segment_survival": moves.segment_survival,
    "customer_month_panel": moves.customer_month_panel,
    # traits, offers and counts
    "exit_drivers": drivers.exit_drivers,
    "offer_response": drivers.offer_response,
    "segment_cube": drivers.segment_cube,
    "journey_types": journeys.journey_types,
    "restatement_impact": versions.restatement_impact,
    "segment_versions": versions.segment_versions,
    "export_reconciliation": versions.export_reconciliation,
}
