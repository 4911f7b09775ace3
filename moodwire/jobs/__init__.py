"""End-to-end batch jobs for model training and result store maintenance."""
