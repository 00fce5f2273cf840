-- uses: archive
SELECT ECO, Opening FROM dim
