"""Models fitted on the ledger: imputation, income forecasting and client segmentation."""
