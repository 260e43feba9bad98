"""Batch jobs that read and write stored tables.

Each job takes input paths and an ``output`` directory, writes each result to a subdirectory and
returns its main result as written. Invalid rows go to ``quarantine`` with a rejection reason.
Reruns overwrite the results, unless the job is documented to merge or resume.
"""
