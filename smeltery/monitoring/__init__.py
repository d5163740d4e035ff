"""Job monitoring reports built from run events and error logs."""
