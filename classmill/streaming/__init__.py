"""Streaming jobs.

Each job processes the files available in its input table, stops, and returns its result table. Rerunning
with the same `out_dir` resumes where it stopped, without data loss or duplicates. If `every` is set, such
as "150 milliseconds", the job keeps running with that trigger interval instead. Input rows may be out of
order, duplicated or arbitrarily late.
"""
