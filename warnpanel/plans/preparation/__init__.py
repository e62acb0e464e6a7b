"""Jobs that turn raw indicators and flags into a labelled training set with no missing values."""
