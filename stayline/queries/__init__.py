"""Predefined queries over a directory of input tables. Each takes (spark, data_dir) and returns a DataFrame.

Queries compute their dependencies from the inputs, and those that run jobs write to a temporary workspace. To
persist outputs or customize settings, use `stayline.plans` or the CLI instead.
"""
