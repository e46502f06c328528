"""Structured Streaming forms of the jobs.

Each ``run_*_stream`` reads a feed folder as a stream of files, keeps its
progress in a checkpoint under the output folder, writes results
exactly once, and can be stopped and restarted at any point. Run with
``available_now=True`` (the default) it processes everything that has landed
and stops; with ``available_now=False`` it keeps running on new files.
"""
