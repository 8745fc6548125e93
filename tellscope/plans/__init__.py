"""End-to-end jobs. Each reads its inputs from paths and writes named outputs to one directory.

Output names are unique across jobs, so a study can keep them all in the same directory.
"""
