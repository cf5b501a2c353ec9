"""Streaming jobs.

Each job has two entry points. ``start_...`` takes streaming DataFrames from any source and returns
the running query. The corresponding job function streams the input tables through that query,
waits until all available data is processed and returns the stored table. Rerunning with the same
``output_dir`` resumes from the checkpoint.

The streams use no watermarks because reports can arrive months late and must still be counted.
"""
