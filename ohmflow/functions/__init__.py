"""Column functions: parsing, labels, conversions, verdicts and grids."""

from ohmflow.functions.columns import (
    FREQ_HEADER, MAX_EXPORT_HZ, MOD_HEADER, PHASE_HEADER, SWEEP_MARKER,
    classify_mu, file_temperature, file_trial, folder_temperature, is_dta_name,
    is_eis_name, is_present, leading_temperature, log_grid, nan_to_null,
    parameter_change, parse_number, path_part, parent_path, polar_to_rect,
    rect_to_polar, relative_residual, strip_ws, summary_label, trial_label,
)

__all__ = [
    "FREQ_HEADER", "MAX_EXPORT_HZ", "MOD_HEADER", "PHASE_HEADER", "SWEEP_MARKER",
    "classify_mu", "file_temperature", "file_trial", "folder_temperature",
    "is_dta_name", "is_eis_name", "is_present", "leading_temperature", "log_grid",
    "nan_to_null", "parameter_change", "parse_number", "path_part", "parent_path",
    "polar_to_rect", "rect_to_polar", "relative_residual", "strip_ws",
    "summary_label", "trial_label",
]
