"""chartprep: clean, profile and summarise uploaded tables into chart-ready data with Spark.

The package turns spreadsheet-style uploads (CSV files, workbooks, ledger exports) into the
tables that sit behind charts: bar, grouped and stacked bars, lines, pies, nested pies,
histograms, density curves and scatter plots, plus the column profiles used to decide which
columns suit which chart.  Every operator is a plain function from DataFrame to DataFrame, so
Catalyst plans, prunes and pushes filters down, and the work runs on the executors.

Layout:
    functions/  column expressions: number parsing, labels, text forms of values
    operators/  DataFrame operators: grouped summaries, shares, distributions, profiles,
                cleaning votes, exact and approximate quantiles, distributed row numbering
    sources/    readers: ledger tables, raw CSV lines, workbook cells, files, chart export
    plans/      end-to-end jobs over a folder of tables, one per named report
    streaming/  Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
