"""OAuth sign-in and token jobs. States are stored only as digests; results contain no raw tokens."""
