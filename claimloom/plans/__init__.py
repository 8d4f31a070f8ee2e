"""The claims extract and the jobs that deliver it."""
