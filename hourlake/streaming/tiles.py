"""Live KPI tiles per district from a stream of hourly readings."""

from pyspark.sql import DataFrame

from hourlake.operators.dimensions import with_district
from hourlake.operators.district_reports import kpi_tiles
from hourlake.sources.day_table import DayTable
from hourlake.sources.lake import Lake
from hourlake.streaming.views import DailyView


def maintain_district_tiles(
    hourly_df: DataFrame, sites_df: DataFrame, lake: Lake
) -> DayTable:
    """Update the tiles table from an hourly stream, deduplicating rows however late they arrive.

    Each row is assigned its site's district at processing time. A tile's window extends into the
    next date, so a new row recomputes the district's tiles starting on its date or the day before.
    """
    view = DailyView(
        "district_tiles",
        fold=lambda df: df.distinct(),
        derive=kpi_tiles,
        keys=("district",),
        output_time="window_start",
        looks_ahead=1,
    )
    return view.maintain(with_district(hourly_df, sites_df), lake)
